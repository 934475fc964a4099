"""Skew-resistant per-group row selection and lookup joins, which avoid sending a hot key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cuverie.functions.sql import evaluate_once, named
from cuverie.workspace import materialize_with_metrics

_MAX_BROADCAST_BYTES = 64 << 20
_BYTES_PER_ROW = 32
_NUM_SALTS = 4096

# With three bits set per key, the false positive rate is about 4% at 16 million keys and about 50% at 64 million.
_BLOOM_FILTER_WORDS = _MAX_BROADCAST_BYTES // _BYTES_PER_ROW


def group_by_hashed_keys(rows: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Group by a ``_hash`` of the keys, followed by the keys themselves.

    Aggregates over strings make Spark sort by the grouping keys. Sorting is fastest when the keys' leading bytes
    differ, which is never the case for URLs.
    """
    return rows.groupBy(*named(_hash=f"xxhash64({', '.join(keys)})"), *keys)


def _select_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    selected = group_by_hashed_keys(rows, keys).agg(
        *named(_row=f"{agg_func}(struct({value_cols}), struct({', '.join(order_by)}))")
    )
    return selected.select(*keys, "_row.*")


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row of each group by ``order_by``. Each task shuffles only one row per group."""
    return _select_row_per_group(rows, keys, order_by, "max_by")


def earliest_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by ``order_by``. Each task shuffles only one row per group."""
    return _select_row_per_group(rows, keys, order_by, "min_by")


def leading(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group by the SQL sort clause ``order_by``, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``limit`` rows per group.
    """
    ranked = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by}) AS {rank_col}",
    )
    return ranked.where(f"{rank_col} <= {limit}")


def lookup_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, which has few rows per key, to the possibly skewed ``rows``, using null-safe key equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A plain join to
    an aggregate reuses the aggregate's partitioning, so a hot key is never split. A null-safe join shuffles both sides,
    and Spark still broadcasts ``facts`` when it is small enough.
    """
    aliases = {key: f"_fact_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(facts.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def lookup_join_non_null(
    rows: DataFrame, facts: DataFrame, key: str, id_cols: Sequence[str]
) -> DataFrame:
    """Left-join like ``lookup_join``, but never match null keys. Rows with a null key are salted by ``id_cols``."""
    salted = rows.selectExpr(
        "*", f"if({key} IS NULL, hash({', '.join(id_cols)}), 0) AS _salt"
    )
    joined = salted.join(
        facts.selectExpr("*", f"int({key} IS NULL) AS _salt"), [key, "_salt"], "left"
    )
    return joined.select(
        *rows.columns, *(name for name in facts.columns if name != key)
    )


def salted_lookup_join(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` with every key salted by ``id_cols``, without relying on runtime skew detection.

    A fact is replicated only for the salts that occur with its key. ``rows`` is read twice, so materialize it first.
    """
    salted = rows.selectExpr(
        "*", f"pmod(xxhash64({', '.join(id_cols)}), {_NUM_SALTS}) AS _salt"
    )
    salted_facts = lookup_join(
        salted.select(*keys, "_salt").distinct(),
        without_broadcast(facts),
        keys,
        "inner",
    )
    return lookup_join(salted, without_broadcast(salted_facts), [*keys, "_salt"])


def without_broadcast(facts: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for joins with exploded rows that Spark underestimates and might otherwise broadcast."""
    return facts.hint("merge")


def apply_bloom_filter(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = _BLOOM_FILTER_WORDS,
    held_back: bool = False,
) -> DataFrame:
    """Return the rows whose key may be in ``keys_df``, or the rest if ``held_back`` is set, without shuffling ``rows``.

    Use this to prefilter a join with too many keys to broadcast. The Bloom filter has at most ``num_words`` 64-bit
    words, one per row, regardless of the key count. Overfilling it adds false positives but never false negatives.
    """
    word_index = f"pmod(shiftright(_sieve_hash, 18), {num_words})"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_sieve_hash, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    cast_keys = ", ".join(
        f"try_cast({key} AS {rows.schema[key].dataType.simpleString()})" for key in keys
    )
    key_hashes = keys_df.selectExpr(f"xxhash64({cast_keys}) AS _sieve_hash")
    key_bits = key_hashes.select(*named(_sieve_word=word_index, _sieve_bits=bit_mask))
    bloom_filter = key_bits.groupBy("_sieve_word").agg(
        *named(_sieve_bits="bit_or(_sieve_bits)")
    )
    hashed = rows.selectExpr(
        "*", evaluate_once(f"xxhash64({', '.join(keys)})", "_sieve_hash")
    )
    might_contain = F.expr(
        f"{word_index} = _sieve_word AND ({bit_mask}) & ~_sieve_bits = 0"
    )
    return hashed.join(
        F.broadcast(bloom_filter),
        might_contain,
        "left_anti" if held_back else "left_semi",
    ).drop("_sieve_hash")


def semi_join(
    rows: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    most_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, such as the rows of a large table affected by a small batch.

    The size of the distinct keys is measured first. If they fit in ``most_bytes``, they are broadcast and ``rows`` is
    not shuffled. Otherwise ``apply_bloom_filter`` prefilters the rows before the shuffle.
    """
    keys_df, size_bytes = _materialize_with_size(keys_df.select(*keys).distinct())
    if size_bytes <= most_bytes:
        return lookup_join(rows, F.broadcast(keys_df), keys, "left_semi")
    return lookup_join(
        apply_bloom_filter(rows, keys_df, keys), keys_df, keys, "left_semi"
    )


def sparse_lookup(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    most_bytes: int = _MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Run a left or anti ``lookup_join`` on wide, mostly unmatched rows, avoiding a shuffle of the unmatched ones.

    ``facts`` is measured first, and broadcast if it fits in ``most_bytes``. Otherwise ``rows`` is read twice, and the
    rows rejected by ``apply_bloom_filter`` bypass the join.
    """
    facts, size_bytes = _materialize_with_size(facts)
    if size_bytes <= most_bytes:
        return lookup_join(rows, F.broadcast(facts), keys, how)
    joined = lookup_join(
        apply_bloom_filter(rows, facts, keys), without_broadcast(facts), keys, how
    )
    return joined.unionByName(
        apply_bloom_filter(rows, facts, keys, held_back=True), allowMissingColumns=True
    )


def _materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with their estimated broadcast size in bytes."""
    size_expr = f"coalesce(sum({_BYTES_PER_ROW} + octet_length(cast(struct({', '.join(rows.columns)}) AS string))), 0)"
    materialized, metrics = materialize_with_metrics(rows, size=size_expr)
    return materialized, metrics["size"]


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, num_keys: int | None
) -> DataFrame:
    """Prefilter a join input more cheaply than ``semi_join``, at the cost of possible false positives.

    ``keys_df`` should already be materialized and counted. Its key hashes are broadcast if they fit; otherwise
    ``apply_bloom_filter`` is used. If ``num_keys`` is None, ``rows`` is returned unfiltered.
    """
    if num_keys is None:
        return rows
    if num_keys * _BYTES_PER_ROW > _MAX_BROADCAST_BYTES:
        return apply_bloom_filter(rows, keys_df, [key])
    key_hashes = keys_df.selectExpr(
        f"xxhash64(cast({key} AS {rows.schema[key].dataType.simpleString()})) AS _wanted"
    )
    return rows.join(
        F.broadcast(key_hashes), F.expr(f"xxhash64({key}) = _wanted"), "left_semi"
    )


def explode_with_position(
    rows: DataFrame, array_expr: str, element_col: str, *keep_cols: str
) -> DataFrame:
    """Explode ``array_expr`` into one row per element, with ``keep_cols``, a 1-based ``position`` and the element."""
    # posexplode_outer stops the optimizer from evaluating ``array_expr`` a second time in an inferred filter.
    exploded = rows.selectExpr(
        *keep_cols, f"posexplode_outer({array_expr}) AS (position, `{element_col}`)"
    )
    return exploded.where("position IS NOT NULL").withColumn(
        "position", F.expr("position + 1")
    )
