"""Extract the main text of web pages using the line-block distribution of text (Chen, 2010).

With the markup stripped, a page is a sequence of lines, with blank lines inserted at container boundaries. The length
of non-link text is summed over a sliding window of lines, with suspected boilerplate down-weighted. A span starts where
the sum becomes positive and ends where it returns to zero, and it counts as content if its peak reaches the ``surge``
threshold. The highest-scoring content span is the article's lead span, which is then extended with the other spans that
continue it.
"""

from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cuverie.llm import batches
from cuverie.llm.page_lines import Element, Line, extract_page_lines

WINDOW_LINES = _BLANK_LINES = 3
SURGE_CHARS = 80

# Score multiplier applied to a span once for each of: being in <article>, being in <main>, and having the title.
_PREFERENCE_FACTOR = 4

# Divisor applied to a line's weight once per boilerplate signal, up to three times.
_SUSPECT_PENALTY = 32

# Maximum lines between a heading and its text, allowing for suspected boilerplate such as a row of share links.
_MAX_HEADING_DISTANCE = 32


class LineContext(NamedTuple):
    """A line's structural context. A single-line container is treated as a ``paragraph`` type within its parent."""

    container: Element
    paragraph: str
    suspect: Element | None
    telltale: bool


class TextSpan(NamedTuple):
    """A range of lines with positive window sums, along with its total weight and maximum window sum."""

    start: int
    end: int
    weight: float
    peak: float


def extract_main_text(
    pages: DataFrame, window: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> DataFrame:
    """Add ``text``, the newline-joined blocks of the article in ``html``, and its length ``n_chars``.

    Pages are never truncated. A page that is null, empty or only boilerplate and links yields an empty text. If spans
    tie on score, the first is chosen as the article. Rows, including duplicates, are processed independently, and other
    columns pass through unless they share a name with an output column.
    """

    def extract_chunk(chunk: pa.Array) -> list:
        raw_pages = chunk.cast(pa.large_binary()).fill_null(b"").to_pylist()
        texts = pa.array(
            [
                extract_page_text(
                    raw_page.decode("utf-8-sig", "replace"), window, surge
                )
                for raw_page in raw_pages
            ]
        )
        return [texts, pc.utf8_length(texts).cast(pa.int64())]

    return batches.add_computed_columns(
        pages, "html", "text string, n_chars long", extract_chunk
    )


def extract_page_text(
    page: str, window: int = WINDOW_LINES, surge: int = SURGE_CHARS
) -> str:
    lines = extract_page_lines(page)
    contexts = list(map(_get_line_context, lines))
    weights = [
        line.weight / _SUSPECT_PENALTY ** min(line.element.doubts + line.telltale, 3)
        for line in lines
    ]
    if not (
        lead := _find_lead_span(
            lines, find_text_spans(weights, contexts, window), surge
        )
    ):
        return ""

    # The article's ancestors are not boilerplate, so recompute the spans with only the remaining penalties.
    lead_element = lines[lead.start].element
    is_trusted = [
        not context.telltale
        and (not context.suspect or context.suspect.holds(lead_element))
        for context in contexts
    ]
    spans = find_text_spans(
        [
            line.weight / (1 if trusted else _SUSPECT_PENALTY)
            for line, trusted in zip(lines, is_trusted)
        ],
        contexts,
        window,
    )
    lead, spans = _find_containing_span(spans, lead.start), [
        span for span in spans if is_trusted[span.start] or span.peak >= surge
    ]
    article_spans = [
        lead,
        *_find_continuation_spans(
            lines,
            contexts,
            [span for span in spans if is_trusted[span.start]],
            lead,
            surge,
        ),
    ]
    first = min(article_spans)
    last = max(article_spans)
    selected_indices = {
        index
        for span in (lead, *spans)
        if first <= span <= last
        for index in range(span.start, span.end)
    }
    for index in range(first.start, len(lines)):
        if is_trusted[index] and _is_article_content(
            lines[index].element, contexts[lead.start].container
        ):
            selected_indices.add(index)
        elif is_trusted[index] and index >= last.end:
            break
    selected_indices.update(_find_heading_above(lines, first.start))
    return "\n".join(lines[index].text for index in sorted(selected_indices))


def _find_containing_span(spans: list[TextSpan], line_index: int) -> TextSpan:
    return next(span for span in spans if span.start <= line_index < span.end)


def _find_lead_span(
    lines: list[Line], spans: list[TextSpan], surge: int
) -> TextSpan | None:
    """Return the highest-scoring span whose boosted peak reaches the threshold.

    A span in suspected boilerplate must also have a heading and an unpenalized weight of at least ``surge``.
    """
    boosts = {}
    for span in spans:
        first_line, span_lines = lines[span.start], lines[span.start : span.end]
        headings = {
            line.heading
            for line in (
                *span_lines,
                *(lines[i] for i in _find_heading_above(lines, span.start)),
            )
        }
        if not first_line.element.doubts or (
            any(headings) and sum(line.weight for line in span_lines) >= surge
        ):
            signal_count = (
                first_line.container.in_article
                + first_line.container.in_main
                + ("h1" in headings)
            )
            boosts[span] = _PREFERENCE_FACTOR**signal_count
    # On a short page no span may reach `surge`, so lower the threshold to the highest peak.
    threshold = min(
        surge, max((span.peak * factor for span, factor in boosts.items()), default=0)
    )
    candidates = [
        span for span, factor in boosts.items() if span.peak * factor >= threshold
    ]
    return max(candidates, key=lambda span: span.weight * boosts[span], default=None)


def _find_continuation_spans(
    lines: list[Line],
    contexts: list[LineContext],
    spans: list[TextSpan],
    lead: TextSpan,
    surge: int,
) -> Iterator[TextSpan]:
    """Yield the spans that continue the lead span.

    These are the other paragraphs in its container, plus spans that reach ``surge`` in a similar sibling container or
    under the same title.
    """
    lead_context = contexts[lead.start]
    lead_container = lines[lead.start].container
    title_indices = [
        index
        for span in spans
        for index in range(span.start, span.end)
        if lines[index].heading == "h1"
    ]
    title_index = max(
        (index for index in title_indices if index < lead.end), default=None
    )
    scope = (
        None
        if title_index is None or lead_container.in_article
        else _find_title_scope(lines[title_index].element, lead_context.container)
    )
    for span in spans:
        context = contexts[span.start]
        container = lines[span.start].container
        meets_threshold = span.peak >= surge
        has_comparable_weight = 2 * span.weight >= lead.weight
        if context[:2] == lead_context[:2]:
            is_continuation = meets_threshold or container.parent is not None
        elif lead_context.paragraph and context.container is lead_context.container:
            is_continuation = lead_context.container.parent is not None and (
                meets_threshold or lead_context.container.holds_title
            )
        elif (container.parent, container.tag, container.classes) == (
            lead_container.parent,
            lead_container.tag,
            lead_container.classes,
        ):
            is_continuation = (
                meets_threshold
                and (bool(container.classes) or has_comparable_weight)
                and not container.in_article
            )
        else:
            is_continuation = False
        if (
            scope
            and scope.holds(container)
            and span.end > title_index
            and meets_threshold
            and not container.in_article
        ):
            is_continuation |= span < lead or (
                span.end - span.start > 1
                and (has_comparable_weight or bool(scope.parent))
            )
        if is_continuation:
            yield span


def _find_title_scope(title: Element, container: Element) -> Element | None:
    """Return the element enclosing all text under a title: <main>, or the lowest common ancestor of both arguments.

    Return None if that is ``container`` itself, unless it is <main>.
    """
    ancestor = container
    while not ancestor.holds(title) or (ancestor.parent and ancestor.parent.in_main):
        ancestor = ancestor.parent
    return None if ancestor is container and ancestor.tag != "main" else ancestor


def _find_heading_above(lines: list[Line], start: int) -> list[int]:
    """Return the index of the heading, if any, for the text at ``start``. A short byline often separates the two."""
    first_line = lines[start]
    preceding = reversed(range(max(start - _MAX_HEADING_DISTANCE, 0), start))
    candidates = (
        i
        for i in preceding
        if not lines[i].telltale
        and lines[i].element.doubts <= first_line.element.doubts
    )
    for index in islice(candidates, 2):
        if heading := lines[index].heading:
            in_article_matches = (
                lines[index].container.in_article == first_line.container.in_article
            )
            return (
                [index]
                if in_article_matches and heading < (first_line.heading or "text")
                else []
            )
        if lines[index].weight >= SURGE_CHARS:
            break
    return []


def _is_article_content(element: Element, container: Element) -> bool:
    """Check for a paragraph, heading or table cell of the article's container, which is kept regardless of weight."""
    is_direct_content = element.container is container and (
        element.heading or element.block in ("p", "th", "caption")
    )
    return bool(
        container.parent
        and (is_direct_content or (element.block == "td" and container.holds(element)))
    )


def find_text_spans(
    weights: list[float], contexts: list, window: int
) -> list[TextSpan]:
    """Return each run of non-empty windows as a range of input lines. Blank lines are inserted at context changes."""
    padded_indices: list[int | None] = [None] * window
    for index, context in enumerate(contexts):
        padded_indices += [None] * (
            _BLANK_LINES if context != contexts[index - 1] else 0
        ) + [index]
    padded_weights = [
        0 if index is None else weights[index] for index in padded_indices
    ] + [0] * window
    prefix_sums = list(accumulate(padded_weights, initial=0))
    window_sums = [
        after - before for before, after in zip(prefix_sums, prefix_sums[window:])
    ]
    spans = []
    for has_text, positions in groupby(
        range(len(window_sums)), lambda position: window_sums[position] > 0
    ):
        if has_text:
            positions = list(positions)
            # The run's first window ends at its first text line, and its last window starts at its last text line.
            first = positions[0] + window - 1
            last = positions[-1]
            weight = prefix_sums[last + 1] - prefix_sums[first]
            peak = max(window_sums[positions[0] : last + 1])
            spans.append(
                TextSpan(padded_indices[first], padded_indices[last] + 1, weight, peak)
            )
    return spans


def _get_line_context(line: Line) -> LineContext:
    ancestor = container = line.container
    while (
        ancestor.lines == 1
        and ancestor.parent
        and not (ancestor.in_article or ancestor.furniture)
    ):
        ancestor = ancestor.parent.container
    paragraph = "" if ancestor is container else f"{container.tag} {container.classes}"
    return LineContext(ancestor, paragraph, line.element.suspect, line.telltale)
