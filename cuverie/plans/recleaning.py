"""Backfill the cleaned table after curators change the grape vocabulary."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import lookup_join, sparse_lookup
from cuverie.plans.cleaning import SHOPS, Cleaner, clean_bottles
from cuverie.schemas import BOTTLE_FIELDS, LONG, record, texts
from cuverie.sinks.loading import length_violation_reason
from cuverie.sinks.tables import Table
from cuverie.workspace import materialize_with_metrics

CHANGES_SCHEMA = record(
    record(raw_id=LONG), texts("website action old_grape new_grape")
)

_ACTION = """CASE
    WHEN id IS NULL THEN if(fits, 'added', NULL)
    WHEN NOT fits THEN 'removed'
    WHEN old_grape IS DISTINCT FROM grape THEN 'updated' END"""


def reclean(
    spark: SparkSession, raw_path: str, cleaned_path: str, vocabulary: str | DataFrame
) -> DataFrame:
    """Update the cleaned table to match a full reload with this vocabulary, preserving the ids of retained rows.

    Returns each raw row present in the table before or after the run, with its old and new grape and an ``action``:
    'kept', 'updated', or, when a value crosses the length limit, 'added' or 'removed'. Changes are also logged in
    ``<cleaned_path>_changes``, and removed rows are quarantined.

    Only the auction shop's blends are resolved again. If any change, the table is rewritten as a single load that
    supersedes the previous ones, without shuffling unchanged rows. The backfill is safe to interrupt and rerun.
    """
    cleaner = Cleaner(spark, SHOPS, raw_path, cleaned_path, vocabulary)
    table = cleaner.cleaned.table
    quarantine = cleaner.cleaned.quarantine
    changes, metrics = materialize_with_metrics(
        _changes(cleaner), added="count_if(action = 'added')", changed="count(*)"
    )
    if metrics["changed"]:
        change_log = Table(spark, f"{table.folder.path}_changes", CHANGES_SCHEMA)
        change_log.append(
            lookup_join(changes, change_log.read(), CHANGES_SCHEMA.names, "left_anti")
        )
    if metrics["changed"] > metrics["added"]:
        with_changes = sparse_lookup(
            table.read(), changes.select("raw_id", "action", "new_grape"), ["raw_id"]
        )
        retained = with_changes.where("action IS DISTINCT FROM 'removed'")
        table.replace(
            retained.withColumns(
                to_columns(grape="nvl2(action, new_grape, grape)")
            ).select(table.schema.names)
        )
    if metrics["added"] and quarantine.exists():
        quarantine.replace(
            quarantine.read().join(
                changes.where("action = 'added'"), "raw_id", "left_anti"
            )
        )

    # Removed rows and rows released from quarantine are now in neither table, so a regular load routes them correctly.
    is_existing = f"id < {table.next_id()}"
    cleaner.run()
    audit_cols = named(
        action=f"if({is_existing}, 'kept', 'added')",
        old_grape=f"if({is_existing}, grape, NULL)",
        new_grape="grape",
    )
    stored = table.read().select("raw_id", "website", *audit_cols)
    return sparse_lookup(
        stored, changes.select("raw_id"), ["raw_id"], "left_anti"
    ).union(changes)


def _changes(cleaner: Cleaner) -> DataFrame:
    recleaned = clean_bottles(cleaner.raw, ["auction"], cleaner.matcher)
    recleaned = recleaned.selectExpr(
        "raw_id",
        "website",
        "grape",
        f"{length_violation_reason(BOTTLE_FIELDS)} IS NULL AS fits",
    )
    existing = (
        cleaner.cleaned.table.read()
        .where("website = 'auction'")
        .selectExpr("raw_id", "id", "grape AS old_grape")
    )
    change_cols = to_columns(action=_ACTION, new_grape="if(fits, grape, NULL)")
    diff = recleaned.join(existing, "raw_id", "left").withColumns(change_cols)
    return diff.where("action IS NOT NULL").select(CHANGES_SCHEMA.names)
