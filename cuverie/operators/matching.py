"""Fuzzy matching of names to their closest vocabulary entries, with no similarity threshold."""

from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType

from cuverie.functions.ranking import BoundedRanker
from cuverie.functions.similarity import Ranker
from cuverie.functions.sql import named
from cuverie.operators.groups import lookup_join
from cuverie.operators.name_index import ENTRIES_PER_SHARD, NameIndex
from cuverie.schemas import INT, TEXT, record
from cuverie.workspace import materialize, materialize_with_metrics

# Vocabulary size limits, in characters: the size up to which brute-force scoring is faster than pruning by bounds,
# the default size per task, and the maximum broadcast size when the index cannot be used (streaming and SQL).
_FEW_CHARS = 20_000
CHARS_PER_TASK = 200_000
_MOST_BROADCAST_CHARS = 8_000_000
_NAME_CACHE_SIZE = 100_000

_CHOICES_TYPE = ArrayType(record(target=TEXT, score=INT))
_CHOICES_ARROW_TYPE = to_arrow_type(_CHOICES_TYPE)


class Matcher:
    """Matches names against a vocabulary of (target, candidate) rows, where each candidate is an alias of its target.

    A vocabulary that fits in ``chars_per_task`` is broadcast, so rows are matched without a shuffle. A larger one is
    loaded into a ``NameIndex``, which is queried with the distinct names. Both strategies give the same results, and
    in both a task emits only the top targets for each name.
    """

    def __init__(self, candidates: DataFrame, chars_per_task: int = CHARS_PER_TASK):
        total_chars = "coalesce(sum(length(target) + length(candidate)), 0)"
        self._candidates, metrics = materialize_with_metrics(
            candidates.select("target", "candidate"),
            chars=total_chars,
            entries="count(*)",
        )
        self._chars, self._index = metrics["chars"], None
        if self._chars > chars_per_task:
            entries_per_task = max(
                1, metrics["entries"] * chars_per_task // self._chars
            )
            self._index = NameIndex(
                self._candidates, min(entries_per_task, ENTRIES_PER_SHARD)
            )

    def match(
        self, df: DataFrame, name_expr: str, output_col: str, count: int = 1
    ) -> DataFrame:
        """Add ``output_col`` with up to ``count`` (target, score) matches for ``name_expr``, best first."""
        return self.match_each(df, f"array({name_expr})", output_col, count).withColumn(
            output_col, F.expr(f"{output_col}[0]")
        )

    def match_each(
        self, df: DataFrame, names_expr: str, output_col: str, count: int = 1
    ) -> DataFrame:
        """Add ``output_col`` with the matches for each element of the array ``names_expr``, preserving its order."""
        names_expr = F.expr(f"coalesce({names_expr}, array())")
        if self._index and not df.isStreaming:
            return self._match_in_index(
                materialize(df.withColumn("_names", names_expr)), output_col, count
            )
        # Marked nondeterministic only to stop the optimizer from re-evaluating the UDF in every filter on its result.
        return df.withColumn(
            output_col, self.function(count).asNondeterministic()(names_expr)
        )

    def function(self, count: int = 1) -> Callable[[Column], Column]:
        """Broadcast the vocabulary and return a UDF that matches an array of names, for streaming and SQL."""
        vocabulary = self._broadcast
        is_small = self._chars <= _FEW_CHARS

        @F.arrow_udf(ArrayType(_CHOICES_TYPE))
        def match_names(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            if is_small:
                get_best_matches = lru_cache(_NAME_CACHE_SIZE)(
                    Ranker(vocabulary.value).best
                )
            else:
                ranker = BoundedRanker(vocabulary.value)
            for batch in batches:
                encoded = batch.flatten().fill_null("").dictionary_encode()
                names = encoded.dictionary.to_pylist()
                if is_small:
                    choices = pa.array(
                        [get_best_matches(name, count) for name in names],
                        _CHOICES_ARROW_TYPE,
                    )
                else:
                    choices = ranker.search(names, count).choices
                offsets = pc.subtract(batch.offsets, batch.offsets[0])
                yield pa.ListArray.from_arrays(offsets, choices.take(encoded.indices))

        return match_names

    @cached_property
    def _broadcast(self) -> Broadcast:
        if self._index and self._chars > _MOST_BROADCAST_CHARS:
            raise ValueError(
                f"a vocabulary of {self._chars} characters is too large to match in a stream or in SQL"
            )
        return self._candidates.sparkSession.sparkContext.broadcast(
            [tuple(row) for row in self._candidates.collect()]
        )

    def _match_in_index(self, df: DataFrame, output_col: str, count: int) -> DataFrame:
        exploded_names = (
            df.select("_names")
            .distinct()
            .selectExpr("_names", "posexplode(_names) AS (position, name)")
        )
        choices = self._index.closest(
            exploded_names.select("name").distinct(), count
        ).select("name", "choices")
        ordered_choices = "array_sort(collect_list(struct(position, choices))).choices"
        choices_per_array = (
            lookup_join(exploded_names, choices, ["name"])
            .groupBy("_names")
            .agg(*named(_choices=ordered_choices))
        )
        matched = lookup_join(df, choices_per_array, ["_names"])
        return matched.selectExpr(
            "* EXCEPT (_names, _choices)",
            f"coalesce(_choices, array()) AS {output_col}",
        )
