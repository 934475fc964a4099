"""Group documents into connected components from per-tile edges, without materializing every edge of a component."""

import numpy as np
from pyspark.sql import DataFrame

from cuverie.functions.sql import to_columns, named
from cuverie.operators.groups import lookup_join


class SpanningForest:
    """Vectorized union-find over the members of one tile. Preserves connectivity with at most one edge per member."""

    def __init__(self, members: int):
        self.roots = np.arange(members)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def add_components(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each ``node``'s ``component`` from ``labels``. An unlabelled node is its own component."""
    return lookup_join(nodes, labels, ["node"]).withColumns(
        to_columns(component="coalesce(component, node)")
    )


def add_component_ids(nodes: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest ``first_id`` in each node's component."""
    labelled = add_components(nodes, labels)
    return lookup_join(
        labelled,
        labelled.groupBy("component").agg(*named(component_id="min(first_id)")),
        ["component"],
    )
