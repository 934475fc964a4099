"""Row numbers, running totals and medians for groups that may be too large for one task.

A window function sends each group to a single task. These operators instead sort the rows globally and split them into
slices of bounded size, so a large group spans many tasks and only one summary per slice is exchanged between them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import PRECEDING_ROWS_FRAME, to_columns, named
from cuverie.workspace import materialize

ROWS_PER_SLICE = 16_384

# A running aggregate, as (aggregate function name, input expression).
AggregateSpec = tuple[str, str]

_MERGE_TEMPLATES = {
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
    "min": "least({}, {})",
    "max": "greatest({}, {})",
}


def _with_sequence_id(
    df: DataFrame, order_by: Sequence, *extra_exprs: str
) -> DataFrame:
    """Add a ``_tick`` ID in sort order, consecutive within a partition and materialized so retries cannot change it."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.selectExpr(
            "*", "monotonically_increasing_id() AS _tick", *extra_exprs
        )
    )


def with_row_number(df: DataFrame, order_by: Sequence, output_col: str) -> DataFrame:
    """Add a global 1-based row number. The ``order_by`` columns should order the rows without ties."""
    sequenced = _with_sequence_id(df, order_by, "spark_partition_id() AS _task")
    partition_stats = (
        sequenced.groupBy("_task")
        .agg(*named(size="count(*)", first_tick="min(_tick)"))
        .collect()
    )
    offsets = [0] * (1 + max((row[0] for row in partition_stats), default=0))
    preceding_rows = 0
    for partition_id, row_count, first_id in sorted(partition_stats):
        offsets[partition_id] = preceding_rows + 1 - first_id
        preceding_rows += row_count
    offset_expr = "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")[_task]"
    return sequenced.withColumn(output_col, F.expr(f"_tick + {offset_expr}")).drop(
        "_task", "_tick"
    )


def build_key_range_filters(df: DataFrame, key: str, num_ranges: int) -> list[str]:
    """Return predicates that split the rows into ``num_ranges`` contiguous, equal-width ranges of an integer key."""
    min_key, max_key = df.selectExpr(
        f"coalesce(min({key}), 0)", f"coalesce(max({key}), 0)"
    ).first()
    boundaries = [
        min_key + (max_key - min_key + 1) * i // num_ranges
        for i in range(num_ranges + 1)
    ]
    return [
        f"{key} BETWEEN {start} AND {end - 1}"
        for start, end in zip(boundaries, boundaries[1:])
    ]


def assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add the ``_slice`` ID required by ``with_running_aggregates``, increasing with ``keys`` and ``order_by``."""
    return _with_sequence_id(df, [*keys, order_by]).selectExpr(
        "* EXCEPT (_tick)", f"_tick div {rows_per_slice} AS _slice"
    )


def with_running_aggregates(
    sliced: DataFrame,
    keys: Sequence[str],
    order_by: str,
    before: Mapping[str, AggregateSpec] | None = None,
    after: Mapping[str, AggregateSpec] | None = None,
) -> DataFrame:
    """Add a running sum, min or max over the rows strictly before, or strictly after, each row in its group.

    Keys must not be null, and ``order_by`` must be unique within a group. Over an empty frame, sum is 0 and min and
    max are null.
    """
    specs = {name: (*spec, "ASC") for name, spec in (before or {}).items()}
    specs |= {name: (*spec, "DESC") for name, spec in (after or {}).items()}
    group_cols = ", ".join(keys)

    def build_window_spec(partition_by: str, sort_key: str, direction: str) -> str:
        return f"(PARTITION BY {partition_by} ORDER BY {sort_key} {direction} {PRECEDING_ROWS_FRAME})"

    slice_aggs, carry_exprs, merged_exprs = {}, {}, {}
    for name, (agg_func, value_expr, direction) in specs.items():
        slice_aggs[name] = f"{agg_func}({value_expr})"
        carry_exprs[f"_carried_{name}"] = (
            f"{agg_func}({name}) OVER {build_window_spec(group_cols, '_slice', direction)}"
        )
        within_slice = f"{agg_func}({value_expr}) OVER {build_window_spec(f'{group_cols}, _slice', order_by, direction)}"
        merged_exprs[name] = _MERGE_TEMPLATES[agg_func].format(
            within_slice, f"_carried_{name}"
        )

    slice_carryovers = (
        sliced.groupBy(*keys, "_slice")
        .agg(*named(**slice_aggs))
        .select(
            *keys,
            "_slice",
            *named(_slices=f"count(*) OVER (PARTITION BY {group_cols})", **carry_exprs),
        )
        .where("_slices > 1")
        .drop("_slices")
    )
    return (
        sliced.join(slice_carryovers, [*keys, "_slice"], "left")
        .withColumns(to_columns(**merged_exprs))
        .drop(*carry_exprs)
    )


def compute_median_bounds(
    df: DataFrame, keys: Sequence[str], value_col: str, weight: str = "1"
) -> DataFrame:
    """Return each group's non-null count (``valued``) and exact median bounds (``lower_middle``, ``upper_middle``).

    Each row counts ``weight`` times.
    """
    histogram = (
        df.where(f"{value_col} IS NOT NULL")
        .groupBy(*keys, value_col)
        .agg(*named(copies=f"sum({weight})"))
    )
    cumulative = with_running_aggregates(
        assign_slices(histogram, keys, value_col),
        keys,
        value_col,
        before={"below": ("sum", "copies")},
        after={"above": ("sum", "copies")},
    )
    median_rows = cumulative.where("abs(below - above) <= copies")
    return median_rows.groupBy(*keys).agg(
        *named(
            valued="max(below + copies + above)",
            lower_middle=f"min({value_col})",
            upper_middle=f"max({value_col})",
        )
    )
