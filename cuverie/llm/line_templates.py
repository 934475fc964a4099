"""Removing boilerplate lines by their templates, found with a fixed-depth parse tree (after He et al., 2017).

A line descends the tree by its number of tokens and then by its leading tokens. Tokens that look like numbers or
addresses are masked beforehand. Within a leaf, a line keeps the tokens that most documents have at the same position,
and the others become ``<*>``. So "Posted by ann on 3 May" and "Posted by bob on 17 May" both have the template
"Posted by <*> on <*> May". Counting takes the place of the usual line-by-line merging, which makes the templates
independent of the order of the rows and lets many tasks share one leaf.

Only built-in expressions run. Identical texts count as one document and get the same result, since whole copies are
for ``near_duplicates`` to remove.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuverie.functions.sql import evaluate_once, to_columns, named
from cuverie.llm.columns import TEXT_KEY, pack_row, unpack_row, words
from cuverie.operators.groups import (
    lookup_join,
    apply_bloom_filter,
    sparse_lookup,
    without_broadcast,
)
from cuverie.workspace import materialize_with_count, materialize

_LINES_EXPR = r"split(text, '\n')"
_TEMPLATE_KEY = ["leaf", "template"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """How templates are found.

    One or more ``leading_tokens`` choose a line's leaf. A template fixes them and at least ``fixed_percent`` of the
    other tokens, and it recurs if ``min_documents`` different texts hold it. Sentences that merely begin alike must not
    become one, so each word that a template leaves free takes ``documents_per_free_word`` more, and no more than
    ``longest_free_run`` may stand in a row. Masked tokens are not free words.

    A leaf with more than ``lines_per_task`` is spread over the tasks, and more than ``broadcast_leaves`` crowded ones
    are joined by a shuffle, for which a filter of a fixed size first rules out other lines. Neither changes the result.
    """

    leading_tokens: int = 2
    fixed_percent: int = 50
    min_documents: int = 3
    documents_per_free_word: int = 2
    longest_free_run: int = 2
    lines_per_task: int = 512
    broadcast_leaves: int = 2_000_000


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = True,
) -> DataFrame:
    """Remove the lines of recurring templates from ``text``, and add ``n_lines`` (before) and ``n_dropped_lines``.

    With ``keep_first`` a template stays in the text with the smallest id, so that an often copied article survives
    once. Null ids come last, and ties go by the texts' hashes.

    Other lines stay byte for byte, among them blank ones and those repeated within one text only. A null text stays
    null and has no lines, an empty one has one, and a text that loses every line becomes empty. Lines and texts may
    have any length. Every row is answered, repeated or not, and other columns pass through unless a result has their
    name.
    """
    uses = materialize(
        _group_by_text_and_template(
            _assign_line_templates(docs, tree), "coalesce(template_key, line_key)"
        )
    )
    recurring = lookup_join(uses, _filter_recurring(uses, tree), _TEMPLATE_KEY, "inner")
    if keep_first:
        recurring = recurring.where("text_key <> first_use.text_key")
    cuts = recurring.groupBy("text_key").agg(
        *named(dropped="flatten(collect_list(line_numbers))")
    )

    rows = sparse_lookup(
        pack_row(docs, text_key=TEXT_KEY), cuts, ["text_key"]
    ).withColumns(to_columns(text="row.text"))
    rows = rows.selectExpr(
        "row",
        "coalesce(dropped, array()) AS dropped",
        evaluate_once(_LINES_EXPR, "lines"),
    )
    remaining = "transform(array_except(sequence(0, array_size(lines) - 1), dropped), number -> lines[number])"
    return unpack_row(
        rows,
        text=f"array_join({remaining}, '\\n')",
        n_lines="bigint(coalesce(array_size(lines), 0))",
        n_dropped_lines="bigint(size(dropped))",
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Each recurring ``template``, with the number of different texts that hold it and the smallest of their ids."""
    found = _filter_recurring(
        _group_by_text_and_template(
            _assign_line_templates(docs, tree), "coalesce(template, line)"
        ),
        tree,
    )
    return found.selectExpr("template", "n_texts", "first_use.doc_id AS first_doc_id")


def _filter_recurring(uses: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    first_use = "min(struct(doc_id IS NULL AS unnumbered, doc_id, text_key))"
    templates = uses.groupBy(*_TEMPLATE_KEY).agg(
        *named(n_texts="count(*)", first_use=first_use)
    )
    return templates.where(f"n_texts >= {tree.min_documents}")


def _group_by_text_and_template(lines: DataFrame, template: str) -> DataFrame:
    """One row for each text and template, which that expression names."""
    uses = lines.groupBy("leaf", *named(template=template), "text_key")
    return uses.agg(
        *named(doc_id="min(doc_id)", line_numbers="flatten(collect_list(line_numbers))")
    )


def _mask_variable_tokens(tokens: str) -> str:
    return f"transform({tokens}, token -> if(token RLIKE '[0-9@]|://', '<*>', token))"


def _assign_line_templates(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Each text's lines in the leaves that have enough documents. ``template`` is null if a line stands for itself."""
    lines = docs.selectExpr("doc_id", f"{TEXT_KEY} AS text_key", "text")
    lines = lines.selectExpr(
        "doc_id", "text_key", f"posexplode({_LINES_EXPR}) AS (number, line)"
    )
    lines = lines.selectExpr(
        "* EXCEPT (line)", evaluate_once(words("line"), "tokens")
    ).where("size(tokens) > 0")
    leaf = f"xxhash64(size(tokens), {_mask_variable_tokens(f'slice(tokens, 1, {tree.leading_tokens})')})"
    lines = lines.selectExpr(
        "* EXCEPT (tokens)", f"{leaf} AS leaf", "array_join(tokens, ' ') AS line"
    )

    # Most lines are alone in their leaf. Counting the leaves first, by their hashes, rules those out cheaply.
    enough = (
        f"count(*) >= {tree.min_documents} AND min(text_key.high) < max(text_key.high)"
    )
    leaves = lines.groupBy("leaf").agg(
        *named(enough=enough, large=f"count(*) > {tree.lines_per_task}")
    )
    leaves, size = materialize_with_count(leaves.where("enough").drop("enough"))
    if size <= tree.broadcast_leaves:
        leaves = F.broadcast(leaves)
    else:
        lines = apply_bloom_filter(lines, leaves, ["leaf"])
        leaves = without_broadcast(leaves)
    per_text = lookup_join(lines, leaves, ["leaf"], "inner").groupBy(
        "leaf", "large", "line", "text_key"
    )
    candidates = materialize(
        per_text.agg(*named(doc_id="min(doc_id)", line_numbers="collect_set(number)"))
    )
    candidates = candidates.withColumns(to_columns(line_key="xxhash64(line)"))
    return lookup_join(
        candidates,
        _build_templates(_find_frequent_tokens(candidates, tree), tree),
        ["line_key"],
    )


def _find_frequent_tokens(candidates: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Per distinct line, its ``cells`` (place, token, support) that enough texts have at that place in its leaf."""
    lines = candidates.groupBy("leaf", "large", "line_key", "line").agg(
        *named(texts="count(*)")
    )
    lines = lines.withColumns(to_columns(salt="if(large, line_key, 0)")).repartition(
        "leaf", "salt"
    )
    lines = lines.selectExpr(
        "* EXCEPT (line)",
        evaluate_once(_mask_variable_tokens("split(line, ' ')"), "tokens"),
    )
    lines = lines.withColumns(to_columns(width="size(tokens)"))
    cells = lines.selectExpr(
        "* EXCEPT (tokens)", "posexplode(tokens) AS (place, token)"
    )
    cells = cells.withColumns(to_columns(cell="xxhash64(leaf, place, token)"))

    # A small leaf lies whole in one task, so its rare tokens can be dropped before they are shuffled.
    cells = cells.withColumns(
        to_columns(nearby="sum(texts) OVER (PARTITION BY cell, leaf, salt)")
    )
    cells = cells.where(f"large OR nearby >= {tree.min_documents}")
    common = (
        cells.groupBy("cell")
        .agg(*named(support="sum(texts)"))
        .where(f"support >= {tree.min_documents}")
    )
    shared = lookup_join(cells, without_broadcast(common), ["cell"], "inner").groupBy(
        "line_key", "width"
    )
    return shared.agg(
        *named(cells="sort_array(collect_list(struct(place, token, support)))")
    )


def _build_templates(lines: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The ``template`` and its hash for the lines that have enough common tokens.

    A template must fix a token with a letter, or all rows of figures of one width would count as the same line.
    """
    # The bar is the support that the required number of tokens reach; null if too few are common at all.
    required = f"{tree.leading_tokens} + int(ceil((width - {tree.leading_tokens}) * {tree.fixed_percent} / 100))"
    lines = lines.selectExpr(
        "*",
        evaluate_once(f"get(sort_array(cells.support, false), {required} - 1)", "bar"),
    )
    lines = lines.where(f"bar IS NOT NULL AND width > {tree.leading_tokens}")
    lines = lines.selectExpr(
        "*", evaluate_once("filter(cells, cell -> cell.support >= bar)", "fixed")
    )
    gap = "cell.place - coalesce(get(fixed, i - 1).place, -1) - 1"
    tail = "width - 1 - try_element_at(fixed, -1).place"
    longest_run = f"greatest(array_max(transform(fixed, (cell, i) -> {gap})), {tail})"
    needed = (
        f"{tree.min_documents} + {tree.documents_per_free_word} * (width - size(fixed))"
    )
    lines = lines.where(f"bar >= {needed} AND {longest_run} <= {tree.longest_free_run}")
    parts = f"transform(fixed, (cell, i) -> repeat('<*> ', {gap}) || cell.token)"
    template = f"array_join({parts}, ' ') || repeat(' <*>', {tail})"
    lines = lines.selectExpr("line_key", evaluate_once(template, "template"))
    return lines.where(r"template RLIKE r'\p{L}'").withColumns(
        to_columns(template_key="xxhash64(template)")
    )
