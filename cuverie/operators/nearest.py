"""A forward as-of join with a time tolerance."""

from pyspark.sql import DataFrame

from cuverie.functions.sql import named
from cuverie.operators.groups import lookup_join


def forward_asof_join(
    left: DataFrame, right: DataFrame, key: str, value_col: str, wait: int
) -> DataFrame:
    """Add to each left row the ``value_col`` of the earliest right row with the same key in [moment, moment + wait].

    Both sides need an integer ``moment`` column; ties are broken by the smallest value. A range join would produce a
    Cartesian product for a hot key. Instead, time is split into buckets of width ``wait``. Each bucket is scanned once
    in reverse order, and only the earliest right row of the next bucket is carried into it.
    """
    bucket_start = f"moment - pmod(moment, {wait}L)"
    left_events = left.selectExpr(key, f"{bucket_start} AS slot", "moment")
    right_events = right.selectExpr(
        key,
        f"struct(moment, {value_col}) AS answer",
        f"stack(2, {bucket_start}, moment, {bucket_start} - {wait}L, {bucket_start}) AS (slot, moment)",
    )
    timeline = (
        left_events.unionByName(right_events, allowMissingColumns=True)
        .groupBy(key, "slot", "moment")
        .agg(*named(asked="bool_or(answer IS NULL)", answer="min(answer)"))
    )
    next_match = f"min(answer) OVER (PARTITION BY {key}, slot ORDER BY moment DESC ROWS UNBOUNDED PRECEDING) AS upcoming"
    matched = timeline.selectExpr("*", next_match).where(
        f"asked AND upcoming.moment <= moment + {wait}L"
    )
    return lookup_join(
        left,
        matched.selectExpr(key, "moment", f"upcoming.{value_col} AS {value_col}"),
        [key, "moment"],
    )
