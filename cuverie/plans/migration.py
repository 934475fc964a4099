"""Migrate bottles from the legacy 19-column schema to the raw table, and clean them."""

from pyspark.sql import DataFrame, SparkSession

from cuverie import rules
from cuverie.functions import text as T
from cuverie.functions.sql import to_columns, named
from cuverie.operators.matching import Matcher
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.registry import job
from cuverie.schemas import BOTTLE_FIELDS, RAW_BOTTLES_SCHEMA, LEGACY_BOTTLES_SCHEMA
from cuverie.sinks.loading import append_atomically
from cuverie.sinks.tables import Table, conform_to_schema, publish
from cuverie.sources.tables import load, table_path
from cuverie.workspace import resolve_output_dir

# Map each raw field to its legacy source columns, in priority order. Critic scores have no target column.
LEGACY_SOURCE_COLUMNS = {
    "country": ["pays"],
    "vintage": ["millesime"],
    "grape": ["cepage"],
    "alcool": ["degre_alcool"],
    "ranking": ["classement"],
    "winery": ["domaine", "producteur"],
    **{name: [name] for name in LEGACY_BOTTLES_SCHEMA.names if name in BOTTLE_FIELDS},
}

_MIGRATION_ID = "early-bottles"

# Legacy rows from the auction shop store region text in the country column.
_CLEANING_SQL = """
    SELECT
        if(website = 'auction', cuverie_auction_name(name, ranking, vintage, NULL), name) AS name,
        cuverie_clean_vintage(vintage) AS vintage,
        winery,
        if(website = 'auction', cuverie_auction_country(country), country) AS country,
        if(website = 'auction', cuverie_auction_region(country), NULL) AS region,
        split(grape, '[/|]') AS grapes,
        cuverie_price_eur(price) AS price_eur,
        cuverie_alcohol_percent(alcool) AS alcohol_percent,
        url,
        website
    FROM {bottles}"""


def to_raw_bottles(legacy_df: DataFrame) -> DataFrame:
    """Map legacy rows to the raw table's column names. Columns outside the legacy schema are rejected."""
    fields = {
        name: f"coalesce({', '.join(map(T.null_tokens, columns))})"
        for name, columns in LEGACY_SOURCE_COLUMNS.items()
    }
    return conform_to_schema(legacy_df, LEGACY_BOTTLES_SCHEMA).select(*named(**fields))


def clean_legacy_bottles(legacy_df: DataFrame, matcher: Matcher) -> DataFrame:
    """Clean legacy rows with the registered SQL rules, returning typed measures and canonical ``grapes``."""
    rules.register(
        legacy_df.sparkSession,
        *(name for name in rules.RULES if name in _CLEANING_SQL),
        prefix="cuverie_",
    )
    cleaned = legacy_df.sparkSession.sql(
        _CLEANING_SQL, bottles=to_raw_bottles(legacy_df)
    )
    matched = matcher.match_each(
        cleaned, f"transform(grapes, piece -> {T.fold('piece')})", "choices"
    )
    return matched.withColumns(to_columns(grapes="flatten(choices).target")).select(
        cleaned.columns
    )


@job
def clean_early_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the legacy table with the registered SQL rules and write the result. Unmatched grapes are dropped."""
    matcher = build_grape_matcher(load(spark, data_dir, "business_grape"))
    cleaned = clean_legacy_bottles(
        load(spark, data_dir, "early_bottles", spread=True), matcher
    )
    return publish(
        cleaned, f"{resolve_output_dir(spark, output_dir)}/cleaned_early_bottles"
    )


@job
def bulk_append_early_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Atomically append all legacy rows to a copy of the raw table and return the table."""
    raw = load(spark, data_dir, "crawled_bottles")
    table = Table(
        spark,
        table_path(resolve_output_dir(spark, output_dir), "crawled_bottles"),
        RAW_BOTTLES_SCHEMA,
    )
    if not table.exists():
        table.append(raw)
    if not table.has_load(_MIGRATION_ID):
        # Infer the schema: an explicit one would hide unexpected columns that must be rejected.
        legacy_df = spark.read.parquet(table_path(data_dir, "early_bottles"))
        append_atomically(
            table, table.with_new_ids(to_raw_bottles(legacy_df)), _MIGRATION_ID
        )
    appended_expr = f"_metadata.file_path RLIKE '-{_MIGRATION_ID}/[^/]+$' AS appended"
    return table.read().selectExpr("id", appended_expr, *BOTTLE_FIELDS)
