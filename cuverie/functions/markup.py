"""Extract text and attributes from a page of real-world HTML, which Spark's XPath functions reject.

A locator is a CSS selector made of tags, ``.class``, ``#id``, ``[name=value]``, ``:nth-of-type(n)``, ``:last-of-type``
and ``:last-child``, combined with spaces, ``>`` or ``~``. By default it extracts the direct text nodes of the matching
elements. The suffix ``@name`` extracts that attribute instead, and ``::all`` extracts each element's full text content.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches one markup token and the text after it. Only tags capture a slash, name, attributes and closing bracket.
_TOKEN_PATTERN = re.compile(
    r"""(?: <!--.*?(?:-->|\Z)
          | <script[\s/>].*?(?:</script\s*>|\Z)
          | <style[\s/>].*?(?:</style\s*>|\Z)
          | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"?|=\s*'[^']*'?|=)*)(>?)
          | <[!?][^>]*>?
        )?
        ((?:[^<]+|<(?!/?[a-z]|[!?]))*)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)

# An entity's semicolon is optional in text but required in attributes, where ``&copy=2`` is part of a URL.
_TEXT_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};?")
_ATTRIBUTE_ENTITY_PATTERN = re.compile(r"&#?\w{1,32};")

_LOCATOR_PATTERN = re.compile(r"\s*(.*?)\s*(?:@([\w-]+)|(::all))?\s*", re.DOTALL)
_CONDITION_PATTERN = r"""\.[\w-]+|#[\w-]+|\[[\w-]+=[^\]]*\]"""
_POSITION_PATTERN = r":nth-of-type\((\d+)\)|:last-(child|of-type)(?![\w-])"
_STEP_PATTERN = re.compile(
    rf"\s*([>~]?)\s*(?=[\w.#\[])([\w-]*)((?:{_CONDITION_PATTERN})*)(?:{_POSITION_PATTERN})?"
)

# HTML's rules for omitted end tags: void elements, and elements that a start tag closes implicitly unless a nested
# list or table is open inside them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_BLOCK_TAGS = "p div ul ol dl table section article nav aside header footer form h1 h2 h3 h4 h5 h6".split()
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS, ("p",)) | {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("tr",),
    "tbody": ("thead", "tbody"),
    "tfoot": ("thead", "tbody"),
    "option": ("option",),
}
_NESTING_TAGS = ("ul", "ol", "dl", "table")
_INLINE_TAGS = frozenset(
    "a abbr b big cite code em font i label mark q s small span strong sub sup time u".split()
)


class SelectorStep(NamedTuple):
    """A compound selector and the combinator that links it to the previous step."""

    relation: str
    tag: str
    classes: list[str]
    attributes: dict[str, str]
    place: int | None
    last: str


def _parse_step(
    combinator: str, tag: str, conditions: str, position: str, last_kind: str
) -> SelectorStep:
    step = SelectorStep(
        combinator, tag.lower(), [], {}, int(position) if position else None, last_kind
    )
    for condition in re.findall(_CONDITION_PATTERN, conditions):
        if condition[0] == ".":
            step.classes.append(condition[1:])
        elif condition[0] == "#":
            step.attributes["id"] = condition[1:]
        else:
            name, _, value = condition[1:-1].partition("=")
            step.attributes[name.lower()] = value.strip("\"'")
    return step


class Locator:
    """A parsed and validated locator.

    With ``each``, it extracts exactly one value, or null, per element matching that selector. With ``label``, it
    extracts only the text nodes that have this label.
    """

    def __init__(self, text: str, each: str | None = None, label: str | None = None):
        selector, attribute, whole_text = _LOCATOR_PATTERN.fullmatch(text).groups()
        if _STEP_PATTERN.sub("", selector) or not (selector or each):
            raise ValueError(f"not a supported locator: {text!r}")
        self.steps = [_parse_step(*parts) for parts in _STEP_PATTERN.findall(selector)]
        self.attribute = attribute and attribute.lower()
        self.whole_text = bool(whole_text)
        self.each = each and Locator(each)
        self.label = label


def _decode_entities(text: str, entity_pattern: re.Pattern) -> str:
    return (
        entity_pattern.sub(lambda match: unescape(match[0]), text)
        if "&" in text
        else text
    )


@dataclass(eq=False)
class Element:
    """An HTML element. Elements and text nodes are indexed in document order, so a subtree is a range of each."""

    tag: str
    source: str
    parent: "Element | None"
    number: int
    first_text: int
    own_texts: list[int]
    end: int = sys.maxsize
    end_text: int = sys.maxsize
    _attributes: dict[str, str] | None = None

    @property
    def attributes(self) -> dict[str, str]:
        """The attributes, parsed lazily from the tag's source. Duplicate names keep their first value."""
        if self._attributes is None:
            self._attributes = {
                name.lower(): _decode_entities(
                    double_quoted or single_quoted or unquoted,
                    _ATTRIBUTE_ENTITY_PATTERN,
                )
                for name, double_quoted, single_quoted, unquoted in reversed(
                    _ATTRIBUTE_PATTERN.findall(self.source)
                )
            }
        return self._attributes


class Page:
    """The elements and decoded text nodes of an HTML page. Comments, scripts and styles are ignored."""

    def __init__(self, html: str):
        self.elements: list[Element] = []
        self.texts: list[str] = []
        self._root = self._current = Element("", "", None, -1, 0, [])
        self._by_tag = defaultdict(list)
        self._open_by_tag = defaultdict(list)
        for slash, tag, source, bracket, text in _TOKEN_PATTERN.findall(html):
            if bracket and not slash:
                self._open(tag.lower(), source)
            elif bracket and (open_stack := self._open_by_tag[tag.lower()]):
                # A misnested inline end tag doesn't close a block that was opened inside the inline element.
                if open_stack[-1].tag not in _INLINE_TAGS or not self._opened_since(
                    open_stack[-1], _IMPLIED_END_TAGS
                ):
                    self._close(open_stack[-1])
            if text:
                self._current.own_texts.append(len(self.texts))
                self.texts.append(_decode_entities(text, _TEXT_ENTITY_PATTERN))

    def read(self, locator: Locator) -> list[str | None]:
        """Return the values extracted by the locator, in document order."""
        if locator.each:
            scopes = self._select(locator.each, self._root)
            return [next(iter(self._values(locator, scope)), None) for scope in scopes]
        return self._values(locator, self._root)

    def label_of(self, index: int) -> str:
        """Return a text node's label: its own text before `` : ``, or else the nearest preceding non-blank text."""
        label, separator, _ = self.texts[index].partition(" : ")
        preceding_texts = (
            self.texts[i] for i in reversed(range(index)) if not self.texts[i].isspace()
        )
        return (
            (label if separator else next(preceding_texts, ""))
            .strip()
            .removesuffix(":")
            .rstrip()
        )

    def _open(self, tag: str, source: str) -> None:
        for tag_to_close in _IMPLIED_END_TAGS.get(tag, ()):
            if (
                open_stack := self._open_by_tag[tag_to_close]
            ) and not self._opened_since(open_stack[-1], _NESTING_TAGS):
                self._close(open_stack[-1])
        self._current = element = Element(
            tag, source, self._current, len(self.elements), len(self.texts), []
        )
        self.elements.append(element)
        self._by_tag[tag].append(element)
        self._open_by_tag[tag].append(element)
        if tag in _VOID_TAGS or source == "/" or source.endswith((" /", '"/', "'/")):
            self._close(element)

    def _opened_since(self, element: Element, tags: Iterable[str]) -> bool:
        """Return whether the element has an open descendant with one of the given tags."""
        innermost = (inner for tag in tags for inner in self._open_by_tag[tag][-1:])
        return element is not self._current and any(
            inner.number > element.number for inner in innermost
        )

    def _close(self, element: Element) -> None:
        """Close the element and any descendants that are still open."""
        while self._current is not element.parent:
            closed = self._open_by_tag[self._current.tag].pop()
            closed.end, closed.end_text = len(self.elements), len(self.texts)
            self._current = closed.parent

    def _values(self, locator: Locator, scope: Element) -> list[str]:
        elements = self._select(locator, scope)
        if name := locator.attribute:
            return [
                element.attributes[name]
                for element in elements
                if name in element.attributes
            ]
        if locator.whole_text:
            return [
                "".join(self.texts[element.first_text : element.end_text])
                for element in elements
            ]
        text_indices = sorted(
            [index for element in elements for index in element.own_texts]
        )
        return [
            self.texts[i]
            for i in text_indices
            if not locator.label or self.label_of(i) == locator.label
        ]

    def _select(self, locator: Locator, scope: Element) -> list[Element]:
        matches = [scope]
        for step in locator.steps:
            if scope is self._root and step.tag:
                candidates = self._by_tag[step.tag]
            else:
                candidates = [
                    e
                    for e in self.elements[scope.number + 1 : scope.end]
                    if step.tag in ("", e.tag)
                ]
            for name in step.classes:
                # Prefilter on the raw source to skip most attribute parsing, unless an entity could encode the name.
                candidates = [
                    e for e in candidates if name in e.source or "&" in e.source
                ]
                candidates = [
                    e
                    for e in candidates
                    if name in e.attributes.get("class", "").split()
                ]
            for name, value in step.attributes.items():
                candidates = [e for e in candidates if e.attributes.get(name) == value]
            matches = _filter_by_combinator(candidates, step.relation, matches)
            if step.place:
                matches = [
                    element
                    for element in matches
                    if self._is_nth_of_type(element, step.place)
                ]
            if step.last:
                matches = [
                    element
                    for element in matches
                    if self._is_last(element, step.last == "of-type")
                ]
        return matches

    def _is_last(self, element: Element, of_type: bool) -> bool:
        sibling = element
        while (
            sibling.end < len(self.elements)
            and (sibling := self.elements[sibling.end]).parent is element.parent
        ):
            if not of_type or sibling.tag == element.tag:
                return False
        return True

    def _is_nth_of_type(self, element: Element, position: int) -> bool:
        preceding_siblings = 0
        for index in reversed(range(element.parent.number + 1, element.number)):
            other = self.elements[index]
            if other.parent is element.parent and other.tag == element.tag:
                preceding_siblings += 1
                if preceding_siblings == position:
                    break
        return preceding_siblings == position - 1


def _filter_by_combinator(
    candidates: list[Element], combinator: str, anchors: list[Element]
) -> list[Element]:
    """Keep the candidates that are children (``>``), subsequent siblings (``~``) or else descendants of an anchor."""
    if combinator == ">":
        parents = set(anchors)
        return [e for e in candidates if e.parent in parents]
    if combinator == "~":
        first_anchor_by_parent = {
            anchor.parent: anchor.number for anchor in reversed(anchors)
        }
        return [
            e
            for e in candidates
            if first_anchor_by_parent.get(e.parent, e.number) < e.number
        ]
    descendants = []
    pending_anchors = anchors[::-1]
    subtree_end = 0
    for element in candidates:
        while pending_anchors and pending_anchors[-1].number < element.number:
            subtree_end = max(subtree_end, pending_anchors.pop().end)
        if element.number < subtree_end:
            descendants.append(element)
    return descendants
