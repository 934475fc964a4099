"""Mixing sources to target weights by weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source queues its documents in a shuffled order, epoch after epoch. An entry's virtual finish time is the words
that its source has queued up to its end, divided by the source's target. Serving all entries by that time until the
budget is spent meets the targets, and every stretch of the mix has the proportions of the whole.

Only built-in expressions run, over rows without texts. Both running totals are taken in range-sorted slices, so a large
source is spread over many tasks, and the sources themselves may be as many as the documents.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cuverie.functions.sql import to_columns, named
from cuverie.llm.columns import ROW_HASH, pack_row, unpack_row, word_count
from cuverie.operators.groups import lookup_join
from cuverie.operators.ordered import assign_slices, with_running_aggregates
from cuverie.workspace import materialize, materialize_with_metrics

_ROW_KEY = f"struct(row.doc_id AS doc_id, {ROW_HASH} AS content)"


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``members`` has a row for each of ``docs``, and ``served`` one for each time that it is taken."""

    docs: DataFrame
    members: DataFrame
    served: DataFrame

    def accounts(self) -> DataFrame:
        """Per document: doc_id, size, source_size, target, the words ``taken``, source, and the ``copies`` taken."""
        uses = self.served.groupBy("key", "twin").agg(*named(copies="count(*)"))
        counted = self.members.join(uses, ["key", "twin"], "left").fillna({"copies": 0})
        return counted.selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "source",
            "copies",
        )

    def documents(self) -> DataFrame:
        """The mix itself: the given rows, each as often as it is taken, in the order in which they are served."""
        distinct = (
            pack_row(self.docs)
            .withColumns(to_columns(key=_ROW_KEY))
            .dropDuplicates(["key"])
        )
        return unpack_row(
            distinct.join(self.served.select("key", "words_before"), "key").orderBy(
                "words_before"
            )
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Share ``budget`` words, by default as many as there are, among the documents' sources.

    ``weights`` has rows (source, weight). No document is taken more than ``max_epochs`` times, and what a source
    cannot supply goes to the others by weight. Each source ends less than one of its documents away from its target,
    and the budget is never exceeded.

    Null is a source like any other, and a source without a positive weight has the target 0. Null and empty texts have
    size 0 and are never taken; long ones are taken whole or not at all. A repeated row counts as a further document.
    Ties in finish time go by id, null first, and then by content, so the result depends only on the rows and the seed.
    No rows give no rows, and further columns may have any name.
    """
    sized = pack_row(docs, source="source", size=word_count("text")).selectExpr(
        f"{_ROW_KEY} AS key", "source", "size"
    )
    distinct, figures = materialize_with_metrics(
        sized.groupBy("key", "source", "size").agg(*named(twins="count(*)")),
        words="coalesce(sum(size * twins), 0)",
    )
    budget = figures["words"] if budget is None else budget
    supplies = distinct.selectExpr("source", "size * twins AS words", "0D AS weight")
    sources = supplies.union(
        weights.where("weight > 0").selectExpr("source", "0L", "double(weight)")
    ).groupBy("source")
    targets = _targets(
        sources.agg(*named(source_size="sum(words)", weight="sum(weight)")),
        budget,
        max_epochs,
    )
    members = lookup_join(distinct, targets, ["source"]).selectExpr(
        "*", "explode(sequence(1, twins)) AS twin"
    )
    members = materialize(members.drop("twins"))
    return MixPlan(
        docs, members, _take_within_budget(_enqueue_entries(members, seed), budget)
    )


def _targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Each source's ``target``: its weight times a common level, which rises while sources run out."""
    sources = materialize(sources)
    most = f"{max_epochs} * source_size"
    level = 0.0
    while True:
        exhausted = f"{most} <= {level!r}D * weight"
        left = f"{budget} - sum(if({exhausted}, {most}, 0))"
        (raised,) = sources.selectExpr(
            f"try_divide({left}, sum(if({exhausted}, 0, weight)))"
        ).first()
        if raised is None or raised <= level:
            return sources.selectExpr(
                "source", "source_size", f"least({most}, {level!r}D * weight) AS target"
            )
        level = raised


def _enqueue_entries(members: DataFrame, seed: int) -> DataFrame:
    """The entries that begin before their source has reached its target, with their virtual ``finish`` time."""
    entries = members.where("size > 0 AND target > 0").selectExpr(
        "key",
        "twin",
        "size",
        "target",
        "source",
        "explode(sequence(1, ceil(target / source_size))) AS epoch",
    )
    turn = (
        f"struct(epoch, xxhash64({seed}, epoch, key.doc_id, twin) AS luck, key, twin)"
    )
    shuffled = entries.selectExpr(
        "struct(source) AS queue", f"{turn} AS turn", "size", "target"
    )
    placed = with_running_aggregates(
        assign_slices(shuffled, ["queue"], "turn"),
        ["queue"],
        "turn",
        before={"ahead": ("sum", "size")},
    )
    due = placed.where("ahead < target")
    return due.selectExpr(
        "(ahead + size) / target AS finish",
        "turn.key",
        "turn.twin",
        "turn.epoch",
        "size",
    )


def _take_within_budget(entries: DataFrame, budget: int) -> DataFrame:
    """The entries that fit the budget in order of finish time, with the ``words_before`` each in the mix."""
    line = entries.selectExpr(
        "0 AS mix", "struct(finish, key, twin, epoch) AS turn", "size"
    )
    placed = with_running_aggregates(
        assign_slices(line, ["mix"], "turn"),
        ["mix"],
        "turn",
        before={"words_before": ("sum", "size")},
    )
    return placed.where(f"words_before + size <= {budget}").select(
        "turn.*", "size", "words_before"
    )
