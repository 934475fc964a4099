"""SQL expressions shared by the operators, and helpers that isolate input columns from internal ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import named

# 96-bit hash of the text, used to detect and join duplicates without shuffling the text itself.
TEXT_KEY = "struct(xxhash64(text) AS high, hash(text) AS low)"

# Hash over all columns of a packed row. The cast is needed because Spark cannot hash maps.
ROW_HASH = "xxhash64(cast(row AS string))"


def words(text: str) -> str:
    """Return a SQL expression that splits ``text`` on whitespace. Null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'\\S+', 0)"


def word_count(text: str) -> str:
    return f"bigint(size({words(text)}))"


def in_fold(fold: int, num_folds: int) -> str:
    """Return a SQL predicate for membership in ``fold``, based only on ``doc_id``. A null id matches no fold."""
    return f"coalesce(crc32(cast(doc_id AS string)) % {num_folds} = {fold}, false)"


def pack_row(docs: DataFrame, **derived: str) -> DataFrame:
    """Nest the input columns in a ``row`` struct next to the derived columns, to avoid clashes with internal names."""
    return docs.select(F.struct("*").alias("row"), *named(**derived))


def unpack_row(rows: DataFrame, **results: str) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any column with the same name."""
    columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(*(columns | dict(zip(results, named(**results)))).values())
