"""End-to-end pipeline from captured pages to the cleaned table, reporting the outcome of each capture."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions.sql import literal_list, named
from cuverie.operators.groups import lookup_join_non_null
from cuverie.plans import cleaning, collection
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS, TABLE_SCHEMAS
from cuverie.sources.captures import IS_USABLE_CAPTURE, deduplicate_captures
from cuverie.sources.tables import read_table, table_path
from cuverie.workspace import resolve_output_dir

_VALUE_FIELDS = [name for name in BOTTLE_FIELDS if name not in ("url", "website")]

_OUTCOME = f"""CASE
    WHEN NOT usable THEN 'failed'
    WHEN website NOT IN ({literal_list(collection.SHOPS)}) THEN 'no_extractor'
    WHEN raw_stored IS NULL THEN 'unlinked'
    WHEN NOT raw_stored THEN 'raw_rejected'
    WHEN clean_stored IS NULL THEN 'raw_only'
    WHEN NOT clean_stored THEN 'clean_rejected'
    ELSE 'cleaned' END"""


def build_catalogue(
    spark: SparkSession,
    listings_path: str,
    pages_path: str,
    vocabulary_path: str,
    raw_path: str,
    cleaned_path: str,
) -> DataFrame:
    """Load the linked products, clean the stored raw rows, and return the outcome of each distinct product capture.

    Both stages skip rows that are already loaded, and outcomes are derived from their output and quarantine tables,
    so initial, resumed and repeated runs return the same rows.
    """
    collection.collect_linked(
        spark, collection.SHOPS, listings_path, pages_path, raw_path
    )
    cleaner = cleaning.Cleaner(
        spark, cleaning.SHOPS, raw_path, cleaned_path, vocabulary_path
    )
    cleaner.run()

    captures = read_table(spark, pages_path, TABLE_SCHEMAS["product_pages"])
    raw = (
        collection.open_raw_table(spark, raw_path)
        .loaded()
        .where("capture_id IS NOT NULL")
    )
    raw = raw.selectExpr("capture_id", "id AS raw_id", "reason IS NULL AS raw_stored")
    cleaned = cleaner.cleaned.loaded().selectExpr(
        "raw_id", "reason IS NULL AS clean_stored", *_VALUE_FIELDS
    )
    value_exprs = {name: f"if(clean_stored, {name}, NULL)" for name in _VALUE_FIELDS}
    return (
        deduplicate_captures(
            captures.selectExpr(
                "capture_id", "url", "website", f"{IS_USABLE_CAPTURE} AS usable"
            )
        )
        .join(
            lookup_join_non_null(raw, cleaned, "raw_id", ["capture_id"]),
            "capture_id",
            "left",
        )
        .select("capture_id", *named(outcome=_OUTCOME, **value_exprs), "url", "website")
    )


@job
def captures_to_cleaned_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Collect and clean all shops, and return each product capture with its outcome and its cleaned row, if any.

    The outcome is 'failed' if the capture has no usable page, 'no_extractor' if its shop has no extractor, 'unlinked'
    if no listing links to it, 'raw_rejected' or 'clean_rejected' if a value exceeds the length limit before or after
    cleaning, 'raw_only' if its shop has no cleaning rules, and 'cleaned' otherwise.
    """
    output_root = resolve_output_dir(spark, output_dir)
    input_paths = (
        table_path(data_dir, name)
        for name in ("listing_pages", "product_pages", "business_grape")
    )
    return build_catalogue(
        spark,
        *input_paths,
        table_path(output_root, "crawled_bottles"),
        f"{output_root}/cleaned_bottles",
    )
