"""Extract grapes from a grape index, merge them into the curated vocabulary and generate match candidates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType

from cuverie.functions import text as T
from cuverie.functions.markup import Locator
from cuverie.functions.sql import literal, named
from cuverie.operators.extraction import locate
from cuverie.operators.groups import (
    latest_per_group,
    lookup_join,
    explode_with_position,
)
from cuverie.operators.matching import Matcher
from cuverie.registry import job
from cuverie.schemas import FLAG, INT, LONG, TEXT, VOCABULARY_SCHEMA, record
from cuverie.sinks.tables import KeyedTable, Table
from cuverie.sources.captures import IS_USABLE_CAPTURE
from cuverie.sources.tables import load, table_path
from cuverie.workspace import materialize, materialize_with_metrics, resolve_output_dir

_FIRST_CELL = "tbody>tr>td:nth-of-type(1)"
_HEADING_ROWS = 2

# Text of the index's "back to top" links.
_BACK_TO_TOP = "↑↑"

MERGED_VOCABULARY_SCHEMA = record(
    grape=TEXT, entry_id=LONG, verified=FLAG, variants=ArrayType(TEXT)
)


def extract_index_cells(captures: DataFrame) -> DataFrame:
    """Extract (url, position, name, variants) from the first cell of each table row in each index page's latest capture."""
    locators = {
        "name": Locator(">a", each=_FIRST_CELL),
        "variants": Locator("ul>li", each=_FIRST_CELL),
    }
    extracted = locate(captures.where(IS_USABLE_CAPTURE), locators).select(
        "url", "fetched_at", "capture_id", "hits.*"
    )
    pages = latest_per_group(extracted, ["url"], ["fetched_at", "capture_id"])
    return explode_with_position(
        pages, "arrays_zip(name, variants)", "cell", "url"
    ).select("url", "position", "cell.*")


def filter_grape_cells(cells: DataFrame) -> DataFrame:
    """Keep cells containing a grape name, dropping headers and "back to top" links."""
    return cells.where(
        f"position > {_HEADING_ROWS} AND name <> {literal(_BACK_TO_TOP)}"
    )


def extract_index_entries(captures: DataFrame) -> DataFrame:
    """Extract the index's grapes as vocabulary rows, each with its source URL and position."""
    column_mapping = {"name": "name", "code": T.slug("name"), "variants": "variants"}
    sanitized_exprs = {
        name: T.quotes_to_spaces(expr) for name, expr in column_mapping.items()
    }
    return filter_grape_cells(extract_index_cells(captures)).select(
        "url", "position", *named(**sanitized_exprs)
    )


def parse_variants(variants: str) -> str:
    """Build an expression that parses comma-separated synonyms into an array of normalized, non-empty names."""
    normalized = f"transform(split({variants}, ','), variant -> {T.fold('variant')})"
    return f"coalesce(array_remove({normalized}, ''), array())"


def get_current_entries(vocabulary: DataFrame) -> DataFrame:
    """Return the latest verified entry for each ``grape`` (the normalized name)."""
    entries = vocabulary.where("verified").select(
        *named(grape=T.fold("name"), entry_id="id"), "name", "variants"
    )
    return latest_per_group(entries.where("grape <> ''"), ["grape"], ["entry_id"])


def candidates(vocabulary: DataFrame) -> DataFrame:
    """Return the match candidates for each verified grape: its normalized name and variants."""
    candidate_expr = (
        f"explode(array_union(array(grape), {parse_variants('variants')})) AS candidate"
    )
    exploded = get_current_entries(vocabulary).selectExpr(
        "grape", "entry_id", candidate_expr
    )
    return exploded.selectExpr(
        "grape", "candidate", "grape <> candidate AS is_variant", "entry_id"
    )


def build_grape_matcher(vocabulary: DataFrame) -> Matcher:
    """Build a fuzzy matcher that maps normalized names to verified grapes."""
    return Matcher(candidates(vocabulary).selectExpr("grape AS target", "candidate"))


def _explode_variants(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode vocabulary entries into (grape, variant) rows, including each grape as its own variant."""
    normalized = entries.selectExpr(
        *extra_columns, f"{T.fold(T.quotes_to_spaces('name'))} AS grape", "variants"
    )
    variant_expr = f"explode(array_union(array(grape), {parse_variants(T.quotes_to_spaces('variants'))})) AS variant"
    return normalized.where("grape <> ''").selectExpr(
        "* EXCEPT (variants)", variant_expr
    )


_GRAPE_AGGREGATES = {
    "entry_id": "max(entry_id)",
    "verified": "bool_or(verified <=> true)",
    "variants": "array_sort(collect_set(nullif(variant, grape)))",
}


def normalize_vocabulary(vocabulary: DataFrame) -> DataFrame:
    """Deduplicate the curated vocabulary by normalized name, merging the variants of duplicate entries."""
    return (
        _explode_variants(vocabulary, "id AS entry_id", "verified")
        .groupBy("grape")
        .agg(*named(**_GRAPE_AGGREGATES))
    )


def merge_index(table: KeyedTable, index_entries: DataFrame) -> DataFrame:
    """Upsert the index's names and variants, and return every grape with its merge ``outcome``."""
    existing = table.read().selectExpr(
        "* EXCEPT (variants)", "explode(array_append(variants, grape)) AS variant"
    )
    all_variants = (
        existing.selectExpr("*", "true AS held")
        .unionByName(
            _explode_variants(index_entries, "false AS held"), allowMissingColumns=True
        )
        .groupBy("grape", "variant")
        .agg(
            *named(
                entry_id="max(entry_id)",
                verified="bool_or(verified)",
                held="bool_or(held)",
            )
        )
    )
    outcome = "CASE WHEN bool_and(held) THEN 'kept' WHEN bool_or(held) THEN 'extended' ELSE 'added' END"
    merged, metrics = materialize_with_metrics(
        all_variants.groupBy("grape").agg(*named(**_GRAPE_AGGREGATES, outcome=outcome)),
        changes="count_if(outcome <> 'kept')",
    )
    if metrics["changes"]:
        table.upsert(merged.where("outcome <> 'kept'").drop("outcome"))
    return merged


@job
def collect_grape_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append grapes from the captured index to a vocabulary table as unverified entries, skipping existing rows."""
    path = table_path(resolve_output_dir(spark, output_dir), "business_grape")
    table = Table(spark, path, record(VOCABULARY_SCHEMA, url=TEXT, position=INT))
    entries = new_entries = materialize(
        extract_index_entries(load(spark, data_dir, "grape_pages", spread=True))
    )
    if table.exists():
        new_entries = lookup_join(
            entries, table.read().select(entries.columns), entries.columns, "left_anti"
        )
    table.append(table.with_new_ids(new_entries).selectExpr("*", "false AS verified"))
    return entries


@job
def grape_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matcher's lookup table: each verified grape's normalized name and variants."""
    return candidates(load(spark, data_dir, "business_grape"))


@job
def merge_grape_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the captured index into a stored copy of the curated vocabulary, preserving ids and verification status.

    A grape's ``outcome`` is 'added' if its name is new, 'extended' if it gained a variant, and 'kept' otherwise.
    """
    table = KeyedTable(
        spark,
        f"{resolve_output_dir(spark, output_dir)}/merged_vocabulary",
        MERGED_VOCABULARY_SCHEMA,
        ["grape"],
    )
    if not table.exists():
        table.upsert(normalize_vocabulary(load(spark, data_dir, "business_grape")))
    return merge_index(
        table, extract_index_entries(load(spark, data_dir, "grape_pages", spread=True))
    )
