"""Clean the raw bottle table and load the results into the cleaned table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import bottles as rules
from cuverie.functions import text as T
from cuverie.functions.blends import format_blend
from cuverie.functions.numbers import (
    bare_litres,
    centilitres_to_litres,
    normalize_decimal_separator,
    digits_or_null,
)
from cuverie.functions.sql import (
    to_columns,
    literal,
    literal_list,
    named,
    stack_rows,
    case_when,
)
from cuverie.operators.matching import Matcher
from cuverie.operators.ordered import build_key_range_filters
from cuverie.plans.blends import (
    RESOLVED_BLEND,
    HAS_PARSE_ERROR,
    with_grape_matches,
    with_components,
)
from cuverie.plans.vocabulary import build_grape_matcher
from cuverie.registry import job
from cuverie.schemas import (
    BOTTLE_FIELDS,
    RAW_BOTTLES_SCHEMA,
    LONG,
    VOCABULARY_SCHEMA,
    record,
)
from cuverie.sinks.loading import ExactlyOnceLoader, AuditTable
from cuverie.sources.tables import load, read_table, table_path
from cuverie.workspace import resolve_output_dir


def build_field_rules(
    raw_expr: Callable[[str], str] = str,
) -> dict[str, dict[str, str]]:
    """Build cleaning expressions by shop and field; other fields are copied. ``raw_expr`` maps a raw field to SQL."""
    name = rules.extract_base_name(
        raw_expr("name"), raw_expr("ranking"), raw_expr("vintage")
    )
    litres = bare_litres(raw_expr("bottle_size"))
    blend = format_blend("components.share", "components.grape_name")
    return {
        "merchant": {"price": normalize_decimal_separator(raw_expr("price"))},
        "boutique": {
            "name": name,
            "vintage": digits_or_null(raw_expr("vintage")),
            "bottle_size": centilitres_to_litres(raw_expr("bottle_size")),
            "grape": f"CASE WHEN NOT {HAS_PARSE_ERROR} THEN {blend} END",
            "viticulture": rules.normalize_farming_method(raw_expr("viticulture")),
            "alcool": rules.strength(raw_expr("alcool")),
        },
        "auction": {
            "name": rules.without_case_note(rules.without_size(name, litres)),
            "vintage": digits_or_null(raw_expr("vintage")),
            **rules.origin(raw_expr("region")),
            "bottle_size": litres,
            "grape": RESOLVED_BLEND,
        },
    }


RULES = build_field_rules()
SHOPS = tuple(RULES)

# Placeholder strings that are stored as null, by shop.
NULL_TEXTS = {"merchant": ("",), "boutique": ("", "NULL"), "auction": ("", "NULL")}

CLEANED_COLUMNS = ("raw_id", *BOTTLE_FIELDS)
_VALUE_FIELDS = tuple(name for name in BOTTLE_FIELDS if name != "website")
_UNPARSED_BLENDS = AuditTable(
    "unparsed_blend", shown=("website", "url"), instead_of="grape"
)


def clean_bottles(
    raw: DataFrame, shops: Sequence[str] = SHOPS, matcher: Matcher | None = None
) -> DataFrame:
    """Clean the given shops' raw rows in one pass, renaming ``id`` to ``raw_id`` and preserving extra columns.

    If a blend cannot be parsed, ``grape`` is set to null and the raw value is kept in ``unparsed_blend``.
    """
    if unknown_shops := [shop for shop in shops if shop not in RULES]:
        raise ValueError(
            f"no cleaning rules for {', '.join(unknown_shops)}; known shops: {', '.join(SHOPS)}"
        )
    if "auction" in shops and matcher is None:
        raise ValueError("cleaning the auction shop needs the grape vocabulary")

    def normalize_nulls(name: str) -> str:
        is_missing = case_when(
            "website",
            {shop: f"{name} IN ({literal_list(NULL_TEXTS[shop])})" for shop in shops},
        )
        return f"if({is_missing}, NULL, {name})"

    def build_rule_expr(name: str) -> str:
        return case_when(
            "website",
            {shop: RULES[shop][name] for shop in shops if name in RULES[shop]},
            name,
        )

    df = raw.where(f"website IN ({literal_list(shops)})").withColumnRenamed(
        "id", "raw_id"
    )
    df = with_components(
        df.withColumns(
            to_columns(**{name: normalize_nulls(name) for name in _VALUE_FIELDS})
        ),
        shops,
    )
    if "auction" in shops:
        df = with_grape_matches(df, matcher, "website = 'auction'")
    rule_exprs = {
        name: build_rule_expr(name)
        for name in _VALUE_FIELDS
        if build_rule_expr(name) != name
    }
    unparsed_expr = (
        f"CASE WHEN {HAS_PARSE_ERROR} THEN grape END"
        if "boutique" in shops
        else "string(NULL)"
    )
    output_exprs = {
        name: T.quotes_to_spaces(normalize_nulls(name) if name in rule_exprs else name)
        for name in _VALUE_FIELDS
    }
    df = df.withColumns(to_columns(unparsed_blend=unparsed_expr, **rule_exprs)).drop(
        "components", "choices"
    )
    return df.withColumns(to_columns(**output_exprs))


class Cleaner:
    """Incrementally loads a cleaned table from a raw table.

    The cleaned table has the 21 bottle columns followed by ``raw_id``. Rows with a value over the length limit go to
    ``<path>_quarantine``, and unparseable blends are recorded in ``<path>_unparsed_blends``. ``vocabulary`` is a
    DataFrame or a table path, and is only required for the auction shop.
    """

    def __init__(
        self,
        spark: SparkSession,
        shops: Sequence[str],
        raw_path: str,
        cleaned_path: str,
        vocabulary: str | DataFrame | None = None,
    ):
        self.shops, self.matcher = list(shops), None
        self.raw = read_table(
            spark, raw_path, RAW_BOTTLES_SCHEMA, verify=True, spread=True
        )
        self.cleaned = ExactlyOnceLoader(
            spark,
            cleaned_path,
            record(RAW_BOTTLES_SCHEMA, raw_id=LONG),
            "raw_id",
            stage="cleaning",
        )
        if vocabulary is not None and "auction" in shops:
            vocabulary_df = (
                vocabulary
                if isinstance(vocabulary, DataFrame)
                else read_table(spark, vocabulary, VOCABULARY_SCHEMA)
            )
            self.matcher = build_grape_matcher(vocabulary_df)

    def run(self, predicate: str = "true") -> int:
        """Clean and load the raw rows that match ``predicate`` and are not loaded yet, and return the row count."""
        pending = self.cleaned.pending(
            self.raw.where(
                f"website IN ({literal_list(self.shops)}) AND ({predicate})"
            ),
            "id",
        )
        audit_tables = (
            {"unparsed_blends": _UNPARSED_BLENDS} if "boutique" in self.shops else {}
        )
        cleaned = clean_bottles(pending, self.shops, self.matcher)
        return self.cleaned.load(cleaned, pending.select("id"), reports=audit_tables)

    def reconcile(self) -> DataFrame:
        """Count the raw, stored, quarantined and skipped (no cleaning rules) rows for each website."""
        non_null_counts = {
            f"with_{name}": f"count({name})" for name in ("vintage", "country", "grape")
        }
        df = self.raw.selectExpr("website", "'raw' AS side", "id")
        for output_df in (
            self.cleaned.table.read().selectExpr(
                "website", "'stored' AS side", "vintage", "country", "grape"
            ),
            self.cleaned.quarantine.read().selectExpr("website", "'rejected' AS side"),
        ):
            df = df.unionByName(output_df, allowMissingColumns=True)
        row_counts = {
            f"{side}_rows": f"count_if(side = '{side}')"
            for side in ("raw", "stored", "rejected")
        }
        skipped_count = f"count_if(side = 'raw' AND (website IN ({literal_list(self.shops)})) IS NOT TRUE)"
        return df.groupBy("website").agg(
            *named(
                **row_counts,
                skipped_rows=skipped_count,
                **non_null_counts,
                last_raw_id="max(id)",
            )
        )


def _build_cleaner(
    spark: SparkSession, shops: Sequence[str], data_dir: str, output_dir: str | None
) -> Cleaner:
    cleaned_path = f"{resolve_output_dir(spark, output_dir)}/cleaned_bottles"
    raw_path = table_path(data_dir, "crawled_bottles")
    vocabulary_path = table_path(data_dir, "business_grape")
    return Cleaner(spark, shops, raw_path, cleaned_path, vocabulary_path)


def _clean_shop(
    spark: SparkSession, shop: str, data_dir: str, output_dir: str | None
) -> DataFrame:
    """Clean the shop's new rows, then read back all of its cleaned rows, including quarantined ones."""
    cleaner = _build_cleaner(spark, [shop], data_dir, output_dir)
    cleaner.run()
    return (
        cleaner.cleaned.loaded()
        .where(f"website = {literal(shop)}")
        .selectExpr(*CLEANED_COLUMNS)
    )


@job
def clean_merchant_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the merchant shop's rows into the cleaned table, normalizing prices to use a decimal point."""
    return _clean_shop(spark, "merchant", data_dir, output_dir)


@job
def clean_boutique_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the boutique shop's rows into the cleaned table, parsing blends and normalizing names and units."""
    return _clean_shop(spark, "boutique", data_dir, output_dir)


@job
def clean_auction_bottles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the auction shop's rows into the cleaned table, canonicalizing grapes and splitting country from region."""
    return _clean_shop(spark, "auction", data_dir, output_dir)


@job
def refresh_cleaned_catalogue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    increments: int = 2,
) -> DataFrame:
    """Refresh the cleaned table in separately committed increments, and reconcile it with the raw table.

    The last increment is replayed to simulate a restart, and the replay must not add any rows.
    """
    cleaner = _build_cleaner(spark, SHOPS, data_dir, output_dir)
    range_filters = build_key_range_filters(cleaner.raw, "id", increments)
    for range_filter in [*range_filters, range_filters[-1]]:
        cleaner.run(range_filter)
    return cleaner.reconcile()


@job
def cleaning_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that cleaning rewrites, nulls and fills per shop and field, with the oldest rewritten row's id.

    A spike in nulled values indicates that the shop has changed its text format.
    """
    raw = load(spark, data_dir, "crawled_bottles", spread=True).selectExpr(
        "*", "struct(*) AS raw"
    )
    cleaned = clean_bottles(
        raw, SHOPS, build_grape_matcher(load(spark, data_dir, "business_grape"))
    )
    unpivot_expr = stack_rows(
        {name: f"raw.{name}, {name}" for name in _VALUE_FIELDS}, "field", "old", "new"
    )
    aggregates = named(
        bottles="count(*)",
        rewritten="count_if(old <> new)",
        emptied="count_if(old IS NOT NULL AND new IS NULL)",
        filled="count_if(old IS NULL AND new IS NOT NULL)",
        example_id="min(if(old <> new, raw_id, NULL))",
    )
    return (
        cleaned.selectExpr("raw_id", "website", unpivot_expr)
        .groupBy("website", "field")
        .agg(*aggregates)
    )
