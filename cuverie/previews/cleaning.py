"""Previews of the steps that transform the raw table into the cleaned table."""

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import blends, bottles, numbers, urls
from cuverie.functions import text as T
from cuverie.functions.sql import literal
from cuverie.plans.cleaning import CLEANED_COLUMNS, Cleaner, clean_bottles
from cuverie.plans.spellings import explode_spellings
from cuverie.previews import preview_rule
from cuverie.registry import job
from cuverie.sources.tables import load, table_path
from cuverie.workspace import resolve_output_dir


@job
def scan_table_by_site(
    spark: SparkSession, data_dir: str, shop: str = "auction"
) -> DataFrame:
    """Read the raw table, filtered to one shop."""
    return load(spark, data_dir, "crawled_bottles").where(f"website = {literal(shop)}")


def _load_raw_fields(
    spark: SparkSession, data_dir: str, *fields: str, shop: str | None = None
) -> DataFrame:
    df = (
        scan_table_by_site(spark, data_dir, shop)
        if shop
        else load(spark, data_dir, "crawled_bottles")
    )
    return df.select(*fields)


@job
def null_tokens(
    spark: SparkSession, data_dir: str, field: str = "appellation"
) -> DataFrame:
    """Replace missing-value placeholders in a raw field with null."""
    return preview_rule(_load_raw_fields(spark, data_dir, field), T.null_tokens(field))


@job
def quote_to_space(
    spark: SparkSession, data_dir: str, field: str = "name"
) -> DataFrame:
    """Replace apostrophes in a raw field with spaces."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, field), T.quotes_to_spaces(field)
    )


@job
def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the decimal separator in raw prices to a dot."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "price"),
        numbers.normalize_decimal_separator("price"),
    )


@job
def digits_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set raw vintages to null unless they contain only digits."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "vintage"), numbers.digits_or_null("vintage")
    )


@job
def clean_alcohol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the unit from raw alcohol content and normalize the decimal separator to a dot."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "alcool"), bottles.strength("alcool")
    )


@job
def size_to_litres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw bottle sizes, such as ``75 cl`` or ``0.75L``, to litres."""
    branch_exprs = ", ".join(
        rule("bottle_size")
        for rule in (numbers.bare_litres, numbers.centilitres_to_litres)
    )
    return preview_rule(
        _load_raw_fields(spark, data_dir, "bottle_size"),
        f"if(bottle_size RLIKE '[0-9] ?L', {branch_exprs})",
    )


@job
def dash_to_null_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw farming methods to title case, treating a dash as null."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "viticulture"),
        bottles.normalize_farming_method("viticulture"),
    )


@job
def before_column_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate raw names before their ranking and vintage."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "name", "ranking", "vintage"),
        bottles.extract_base_name("name", "ranking", "vintage"),
    )


@job
def strip_size_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the redundant bottle size from auction names."""
    rule = bottles.without_size("name", T.replace_literal("bottle_size", "L", ""))
    return preview_rule(
        _load_raw_fields(spark, data_dir, "name", "bottle_size", shop="auction"), rule
    )


@job
def strip_case_note(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate raw names before any wooden case note."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "name"), bottles.without_case_note("name")
    )


@job
def keyword_any(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw region contains a French region keyword."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "region"),
        T.contains_any("region", bottles.FRENCH_REGION_WORDS),
    )


@job
def split_country_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split auction regions into country and region."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "region", shop="auction").toDF("origin"),
        **bottles.origin("origin"),
    )


@job
def url_site_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the lot id from each auction URL."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "url", shop="auction"), urls.lot_id("url")
    )


@job
def clean_grape_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw blends, remove non-breaking spaces and tabs, and replace a mistyped ``ù`` with ``%``."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape"), blends.fix_percent_typos("grape")
    )


@job
def drop_parens_without_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip parenthesized remarks from raw blends."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape"), blends.strip_remark("grape")
    )


@job
def before_marker(
    spark: SparkSession, data_dir: str, marker: str = blends.BLENDING_REMARK
) -> DataFrame:
    """Truncate raw blends before the ``marker`` that starts a remark."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape"), T.before("grape", marker)
    )


@job
def char_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the percent signs in each raw blend."""
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape"), T.occurrences("grape", "%")
    )


@job
def splice_list(
    spark: SparkSession, data_dir: str, separator: str = " et "
) -> DataFrame:
    """Split boutique blends on commas, then on a secondary separator, and join the parts with ``|``."""
    parts = blends.split_multi_share_parts(
        T.regex_split("grape", blends.LIST_COMMA_PATTERN), separator
    )
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape", shop="boutique"),
        f"array_join({parts}, '|')",
    )


@job
def all_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each boutique blend splits into parts with at most one percentage each."""
    rule = f"forall({blends.split_boutique_blend('grape')}, piece -> NOT {blends.has_multiple_shares('piece')})"
    return preview_rule(
        _load_raw_fields(spark, data_dir, "grape", shop="boutique"), rule
    )


@job
def mean_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the midpoint of each percentage range in the raw blends."""
    lows, highs = (
        T.extract_all_groups("grape", blends.SHARE_RANGE_PATTERN, group_index)
        for group_index in (1, 2)
    )
    ranges = _load_raw_fields(spark, data_dir, "grape").selectExpr(
        f"inline(arrays_zip({lows}, {highs})) AS (low, high)"
    )
    return preview_rule(ranges, numbers.format_mean("low", "high"))


@job
def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert raw grape spellings to title case."""
    return preview_rule(
        explode_spellings(_load_raw_fields(spark, data_dir, "grape")),
        T.title_case("spelling"),
    )


@job
def fold_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw grape spellings for matching."""
    return preview_rule(
        explode_spellings(_load_raw_fields(spark, data_dir, "grape")),
        T.fold("spelling"),
    )


@job
def slug_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the vocabulary code (slug) for each raw grape spelling."""
    return preview_rule(
        explode_spellings(_load_raw_fields(spark, data_dir, "grape")),
        T.slug("spelling"),
    )


@job
def overwrite_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the rows of shops that need no vocabulary, without writing the result."""
    cleaned = clean_bottles(
        load(spark, data_dir, "crawled_bottles", spread=True), ["merchant", "boutique"]
    )
    return cleaned.selectExpr(*CLEANED_COLUMNS)


@job
def append_non_null(
    spark: SparkSession, data_dir: str, shop: str = "boutique"
) -> DataFrame:
    """Write one shop's cleaned rows to a scratch table and read them back, with new ids and blanks as null."""
    raw_path = table_path(data_dir, "crawled_bottles")
    vocabulary_path = table_path(data_dir, "business_grape")
    cleaner = Cleaner(
        spark,
        [shop],
        raw_path,
        f"{resolve_output_dir(spark)}/cleaned_bottles",
        vocabulary_path,
    )
    cleaner.run()
    return cleaner.cleaned.table.read()
