"""An exact best-match index for vocabularies too large to fit in one task or to compare with every name.

The vocabulary is sorted by length and then by character class counts, and split into shards. Only each shard's minimum
and maximum counts are collected to the driver. These give an upper bound on a name's score in the shard, so each name
is routed only to the shards that could reach its score threshold. Within a shard, character counts prune most of the
remaining pairs.

The threshold starts high and is lowered only for names that are still unresolved. A name with a close match is thus
compared with a small fraction of the vocabulary, while a name without one still gets an exact result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions import text as T
from cuverie.functions.ranking import BoundedRanker, box_upper_bounds
from cuverie.functions.sql import to_columns, named
from cuverie.operators.ordered import assign_slices
from cuverie.workspace import (
    materialize_with_count,
    materialize,
    materialize_with_metrics,
    get_parallelism,
)

ENTRIES_PER_SHARD = NAMES_PER_TILE = 2048

# Approximate cap on the shard count, which keeps shard metadata small. Beyond it, the shard size grows instead.
_MAX_SHARDS = 1 << 16
_SCORE_THRESHOLDS = (94, 84, 70, 1)

# Character classes of roughly equal frequency in European names. All other characters form a fifth class.
_LETTER_CLASSES = ("aou", "eiy", "lmnr", "cdpst")

_MATCH_SCHEMA = "name string, choices array<struct<target: string, score: int>>, tied long, scored long"


class NameIndex:
    """A sharded index of distinct (target, candidate) rows, where each candidate is an alias of its target."""

    def __init__(
        self, candidates: DataFrame, entries_per_shard: int = ENTRIES_PER_SHARD
    ):
        entries = candidates.where("target IS NOT NULL AND candidate <> ''").select(
            "target", "candidate"
        )
        entries, entry_count = materialize_with_count(
            entries.withColumns(to_columns(counts=_char_class_counts("candidate")))
        )
        sliced = assign_slices(
            entries,
            ["counts"],
            "candidate",
            max(entries_per_shard, -(-entry_count // _MAX_SHARDS)),
        )
        self._entries = sliced.withColumnRenamed("_slice", "shard")
        num_dims = len(_LETTER_CLASSES) + 2
        bound_exprs = {
            bound: f"array({', '.join(f'{bound}(counts[{i}])' for i in range(num_dims))})"
            for bound in ("min", "max")
        }
        shard_stats = (
            self._entries.groupBy("shard").agg(*named(**bound_exprs)).collect()
        )
        self._shards = np.array([row.shard for row in shard_stats], np.int64)
        self._boxes = [
            np.array([row[bound] for row in shard_stats], np.int32).reshape(
                -1, num_dims
            )
            for bound in bound_exprs
        ]

    def closest(self, names: DataFrame, count: int = 1) -> DataFrame:
        """Return up to ``count`` (target, score) ``choices`` scoring above 0 for each of the distinct ``names``.

        Choices are sorted by descending score, then by target. ``tied`` counts the candidates with the top score.
        ``visits`` and ``scored`` count the shards searched and the candidates scored.
        """
        empty_choices = {
            "choices": "cast(array() AS array<struct<target: string, score: int>>)"
        }
        pending = names.select(
            "name", *named(**empty_choices, tied="0L", visits="0L", scored="0L")
        )
        kth_score = f"coalesce(get(choices, {count - 1}).score, 0)"
        resolved_dfs = []
        for threshold in (
            _SCORE_THRESHOLDS if len(self._shards) > 1 else _SCORE_THRESHOLDS[-1:]
        ):
            shard_results = self._search(
                pending.selectExpr(
                    "name", f"greatest({threshold}, {kth_score}) AS bar"
                ),
                count,
            )
            previous_stats = pending.withColumns(to_columns(**empty_choices))
            merged = _merge_shard_results(
                shard_results.withColumns(to_columns(visits="1L")).unionByName(
                    previous_stats
                ),
                count,
            )
            is_unresolved = (
                f"{kth_score} < {threshold} AND length(coalesce(name, '')) > 0"
            )
            merged, metrics = materialize_with_metrics(
                merged, doubtful=f"count_if({is_unresolved})"
            )
            resolved_dfs.append(merged.where(f"NOT ({is_unresolved})"))
            pending = merged.where(is_unresolved)
            if not metrics["doubtful"]:
                break
        return reduce(DataFrame.union, resolved_dfs, pending)

    def _search(self, names: DataFrame, count: int) -> DataFrame:
        """Search the shards that could reach each name's threshold (``bar``), replicating a shard per tile of names."""
        shards, boxes = self._shards, self._boxes

        @F.arrow_udf("array<bigint>")
        def find_candidate_shards(counts: pa.Array, thresholds: pa.Array) -> pa.Array:
            counts, thresholds = (
                counts.flatten().to_numpy().reshape(len(thresholds), -1),
                thresholds.to_numpy(),
            )
            chunks = np.array_split(
                np.arange(len(thresholds)),
                1 + len(thresholds) * len(shards) // (1 << 18),
            )
            masks = [
                box_upper_bounds(counts[chunk], *boxes) >= thresholds[chunk, None]
                for chunk in chunks
            ]
            offsets = np.cumsum(
                np.concatenate([[0], *(mask.sum(axis=1) for mask in masks)])
            )
            return pa.ListArray.from_arrays(
                offsets, np.concatenate([shards[mask.nonzero()[1]] for mask in masks])
            )

        def search_shard(tile: pa.Table, shard: pa.Table) -> pa.Table:
            ranker = BoundedRanker(
                zip(shard["target"].to_pylist(), shard["candidate"].to_pylist())
            )
            ranking = ranker.search(
                tile["name"].to_pylist(), count, tile["bar"].to_numpy()
            )
            return pa.table({"name": tile["name"], **ranking._asdict()})

        candidate_shards = find_candidate_shards.asNondeterministic()(
            F.expr(_char_class_counts("coalesce(name, '')")), "bar"
        )
        probes = materialize(
            names.withColumn("shards", candidate_shards).selectExpr(
                "name", "bar", "explode(shards) AS shard"
            )
        )
        tile_counts = F.broadcast(
            probes.groupBy("shard").agg(
                *named(tiles=f"ceil(count(*) / {NAMES_PER_TILE})")
            )
        )
        probe_side = probes.join(tile_counts, "shard").selectExpr(
            "shard", "pmod(xxhash64(name), tiles) AS tile", "name", "bar"
        )
        index_side = self._entries.join(tile_counts, "shard")
        index_side = index_side.selectExpr(
            "shard", "explode(sequence(0L, tiles - 1)) AS tile", "target", "candidate"
        )
        # Set the partition count explicitly: the search is far more expensive than its input size suggests to Spark.
        num_partitions = get_parallelism(names.sparkSession)
        cogroup_keys = ("shard", "tile")
        probe_side, index_side = (
            side.repartition(num_partitions, *cogroup_keys).groupBy(*cogroup_keys)
            for side in (probe_side, index_side)
        )
        return probe_side.cogroup(index_side).applyInArrow(search_shard, _MATCH_SCHEMA)


def _char_class_counts(text: str) -> str:
    """Build a SQL array of the text's length, its count per letter class, and its count of other characters."""
    class_counts = (
        f"length({text}) - length({T.without(text, letters)})"
        for letters in _LETTER_CLASSES
    )
    return f"array(length({text}), {', '.join(class_counts)}, length({T.without(text, ''.join(_LETTER_CLASSES))}))"


def _merge_shard_results(found: DataFrame, count: int) -> DataFrame:
    """Merge per-shard results into one row per name, keeping the top ``count`` targets."""
    sum_exprs = {name: f"sum({name})" for name in ("visits", "scored")}
    grouped = found.groupBy("name").agg(
        *named(parts="collect_list(struct(choices, tied))", **sum_exprs)
    )
    sorted_choices = "sort_array(transform(flatten(parts.choices), choice -> (-choice.score AS loss, choice.target)))"
    score = "-element_at(ordered, int(array_position(ordered.target, target))).loss"
    top_targets = f"slice(array_distinct(ordered.target), 1, {count})"
    top_score_ties = (
        "if(get(part.choices, 0).score = -get(ordered, 0).loss, part.tied, 0)"
    )
    result_cols = named(
        choices=f"transform({top_targets}, target -> named_struct('target', target, 'score', {score}))",
        tied=f"aggregate(parts, 0L, (sum, part) -> sum + {top_score_ties})",
    )
    return grouped.withColumns(to_columns(ordered=sorted_choices)).select(
        "name", *result_cols, *sum_exprs
    )
