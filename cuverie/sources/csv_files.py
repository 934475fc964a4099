"""Readers for CSV files with a header row. Columns are mapped by position, not by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cuverie.functions import text as T
from cuverie.functions.arrays import nth
from cuverie.functions.sql import named
from cuverie.operators.groups import explode_with_position
from cuverie.schemas import texts

# Spark options for RFC 4180 CSV.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Null is written as an empty field and an empty string as "". A sentinel nullValue lets the reader distinguish them.
CSV_READ_OPTIONS = CSV_OPTIONS | {"nullValue": chr(0xFFFF) * 4}

_QUOTED_FIELD_PATTERN = '"((?:[^"]++|"")*+)"?'
_UNQUOTED_FIELD_PATTERN = r"((?:[^,\r\n]++|\r(?!\n))*+)"
_FIELD_PATTERN = f"(?:{_QUOTED_FIELD_PATTERN})?+{_UNQUOTED_FIELD_PATTERN}"
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_csv_dump(
    spark: SparkSession, path: str, column_names: Sequence[str]
) -> DataFrame:
    """Read a CSV file of any size, with a header and one record per line, into the given string columns.

    The file is split on line boundaries, so a malformed record never affects another. Records with too few or too many
    fields are preserved in ``bad_record``. Spark only detects them when it reads all columns, so materialize the result
    before selecting a subset. Unquoted empty fields become null, and all other values are left unchanged.
    """
    reader = spark.read.schema(texts(" ".join([*column_names, "bad_record"])))
    # Unless charToEscapeQuoteEscaping is set, the parser uses NUL for it and drops that character from the data.
    options = CSV_READ_OPTIONS | {
        "columnNameOfCorruptRecord": "bad_record",
        "charToEscapeQuoteEscaping": chr(0xFFFF),
    }
    return reader.options(**options).csv(path)


def format_dump_record(number_expr: str, *string_exprs: str) -> str:
    """Build a SQL expression for a CSV dump line: an unquoted number, then quoted strings, with nulls left empty."""
    quoted_exprs = (
        f"""nvl('"' || replace({expr}, '"', '""') || '"', '')"""
        for expr in string_exprs
    )
    return f"concat_ws(',', nvl(string({number_expr}), ''), {', '.join(quoted_exprs)})"


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Read small CSV files as one (list_id, fetched_at, csv_text) row per file, for parsing with ``records``."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.selectExpr(
        "xxhash64(path) AS list_id",
        "modificationTime AS fetched_at",
        "string(content) AS csv_text",
    )


def records(
    files_df: DataFrame, text_column: str, field_names: Sequence[str]
) -> DataFrame:
    """Parse the CSV content in ``text_column`` into one row per record, skipping headers and empty lines.

    The column is replaced by ``position``, the raw ``record``, and its leading fields, named by ``field_names``.
    Missing fields are null. Quoted fields may contain commas, line breaks and doubled quotes.
    """
    passthrough_columns = [name for name in files_df.columns if name != text_column]
    records_df = explode_with_position(
        files_df,
        T.extract_all_groups(text_column, _RECORD_PATTERN, 0),
        "record",
        *passthrough_columns,
    ).where("position > 1")
    quoted, unquoted = (
        T.extract_all_groups("concat(',', record)", rf"\G,{_FIELD_PATTERN}", group)
        for group in (1, 2)
    )
    values_expr = f"""zip_with({quoted}, {unquoted}, (quoted, plain) -> concat(replace(quoted, '""', '"'), plain))"""
    parsed_df = records_df.selectExpr(
        *passthrough_columns,
        "position - 1 AS position",
        "record",
        f"{values_expr} AS _values",
    )
    column_exprs = {
        name: nth("_values", index) for index, name in enumerate(field_names, 1)
    }
    return parsed_df.select("*", *named(**column_exprs)).drop("_values")
