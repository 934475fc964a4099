"""Preview jobs that run individual pipeline steps in isolation over full tables.

Use a preview to inspect one step's output on real data when debugging a job or before changing a rule.
"""

from pyspark.sql import DataFrame

from cuverie.functions.sql import named


def preview_rule(df: DataFrame, rule: str | None = None, **rules: str) -> DataFrame:
    """Return distinct rows with their count (``occurs``) and the rule's ``result``, or one column per named rule."""
    value_counts = df.groupBy(*df.columns).agg(*named(occurs="count(*)"))
    return value_counts.select("*", *named(**(rules or {"result": rule})))
