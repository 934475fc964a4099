"""Strip HTML markup from a page and extract one line per text block.

Only content that is not visible text is dropped: scripts, styles, comments, hidden elements and controls. Every other
block becomes a line. If its tag, attributes or wording suggest a menu, notice, advert or user comments, the line is
flagged as likely boilerplate, which only lowers its weight. Malformed HTML is parsed leniently, in linear time.
"""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

# Tags, grouped by how they affect line extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article main div section center td".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form dialog menu".split())
_NON_TEXT_TAGS = frozenset("button select label svg object audio video".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | {"address", "details", "summary"}
)
_BLOCK_TAGS |= set(
    "p br hr pre blockquote ul ol li dl dt dd table caption tr th figure figcaption fieldset".split()
)
_NEVER_OPENED_TAGS = frozenset(
    "html head body area base br col embed hr img input link meta param source track wbr".split()
)

# Class, id or role keywords that indicate boilerplate, unless the name only describes the content (e.g. "has-sidebar").
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?<![a-z0-9])(ad|advert\w*|adsbygoogle|sponsor\w*|promo|banner|masthead|header|footer|contentinfo|copyright|nav"
    r"|navbar|navigation|menu|breadcrumb|pagination|sidebar|complementary|related|share|social|newsletter|subscribe"
    r"|cookie|consent|gdpr|notice|alert|popup|modal|dialog|comment|commentlist|reply|replies|disqus)"
    r"s?[0-9]?(?![a-z0-9])"
)
_ARTICLE_NAMES = ("article", "entry", "post", "story")
_DESCRIPTIVE_NAME_PATTERN = re.compile(
    rf"(?<!\S)(?:(?:has|no|tag|category)[-_]|\S*with(?:out)?[-_]|(?:{'|'.join(_ARTICLE_NAMES)})[-_]+head)\S*"
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z])")

# Ad labels, copyright notices and comment section headings in English, French, German and Spanish.
_AD_LABEL_PATTERN = re.compile(
    "advertisement|sponsored|publicité|anzeige|publicidad", re.IGNORECASE
)
_COPYRIGHT_NOTICE_PATTERN = re.compile(
    r"(?:©|copyright (?:©|\(c\)|\d{4})).{0,120}"
    r"|.{0,80}(?:all rights reserved|tous droits réservés|alle rechte vorbehalten|todos los derechos reservados)\.?",
    re.IGNORECASE,
)
_COMMENTS_HEADING_PATTERN = re.compile(
    r"(?:(?:\d+ )?(?:reader |user )?(?:comments?|commentaires?|kommentare?|comentarios?)(?: ?\(\d+\))?"
    r"|\d+ (?:responses?|reply|replies)|leave a (?:comment|reply)) ?:?",
    re.IGNORECASE,
)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
    | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])(?:[^<>]*/>|.*?(?:</\1\b[^>]*>?|\Z))
    | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]+|=)*)>?
    | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#0*(\d{1,8})\d*")

_MIN_WRAPPED_CHARS = 200


@dataclass(eq=False, slots=True)
class Element:
    """A node in the parsed HTML tree. ``furniture`` is true if it looks like boilerplate.

    ``chars`` is its text length excluding nested links and boilerplate, and ``lines`` its non-boilerplate line count.
    Elements are numbered in document order, so a subtree spans ``number`` to ``number + descendants``.
    Among the element and its ancestors, ``block`` is the tag of the nearest block, ``suspect`` is the nearest
    boilerplate element, and ``doubts`` is the number of boilerplate elements.
    """

    tag: str = ""
    classes: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    container: "Element | None" = field(default=None, repr=False)
    suspect: "Element | None" = field(default=None, repr=False)
    furniture: bool = False
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    in_main: bool = False
    in_article: bool = False
    named_article: bool = False
    block: str = ""
    heading: str = ""
    holds_title: bool = False
    holds_main: bool = False
    doubts: int = 0
    chars: int = 0
    lines: int = 0
    number: int = 0
    descendants: int = 0

    def holds(self, other: "Element") -> bool:
        return self.number <= other.number <= self.number + self.descendants


class Line(NamedTuple):
    """A text block. ``weight`` is its non-link text length, and ``telltale`` flags text that reads like boilerplate."""

    text: str
    weight: int
    element: Element
    telltale: bool = False

    @property
    def heading(self) -> str:
        return self.element.heading

    @property
    def container(self) -> Element:
        """The layout container that the line belongs to."""
        return self.element.container


def extract_page_lines(page: str) -> list[Line]:
    """Return all visible text blocks in document order, with entities decoded and whitespace collapsed."""
    elements, blocks = _parse_html(page)
    for element in reversed(elements[1:]):
        if not element.furniture or element.holds_title or element.holds_main:
            element.parent.chars += element.chars
        element.parent.descendants += 1 + element.descendants
        element.parent.holds_title |= element.holds_title
        element.parent.holds_main |= element.holds_main
    for index, element in enumerate(elements[1:], 1):
        # A form that wraps the whole page, or an unclosed menu, must not mark the article as boilerplate.
        wraps_page = element.holds_title and element.chars > max(
            elements[0].chars / 2, _MIN_WRAPPED_CHARS
        )
        element.furniture &= not (wraps_page or element.holds_main)
        element.number, element.doubts = (
            index,
            element.parent.doubts + element.furniture,
        )
        element.suspect = element if element.furniture else element.parent.suspect

    lines = []
    for block in blocks:
        if text := " ".join("".join(text for text, _ in block).split()):
            element = min(
                (element for part, element in block if part.strip()),
                key=lambda element: element.doubts,
            )
            lines.append(Line(text, _weight(text, block), element))
    ad_labels = (
        index
        for index, line in enumerate(lines)
        if _AD_LABEL_PATTERN.fullmatch(line.text)
    )
    for index in {
        *ad_labels,
        *_find_teaser_lines(lines),
        *_find_comment_lines(lines),
        *_find_copyright_footer_lines(lines),
    }:
        lines[index] = lines[index]._replace(telltale=True)
    for line in lines:
        line.element.lines += not line.telltale
    for element in reversed(elements[1:]):
        element.parent.lines += 0 if element.furniture else element.lines
    return lines


def _weight(text: str, parts: list[tuple[str, Element]]) -> int:
    """Return a line's non-link text length. Links separated only by punctuation count as a menu and get weight 0."""
    link_chars = sum(
        len(" ".join(part.split())) + 1 for part, element in parts if element.in_link
    )
    if link_chars and not any(
        char.isalnum()
        for part, element in parts
        if not element.in_link
        for char in part
    ):
        return 0
    return max(len(text) - link_chars, 0)


def _find_teaser_lines(lines: list[Line]) -> Iterator[int]:
    """Yield the indices of link-only lines among paragraphs, excluding paragraphs, headings, list items and cells."""
    paragraph_containers = {
        line.container for line in lines if line.element.block == "p"
    }
    for index, line in enumerate(lines):
        if not (line.weight or line.heading) and line.container in paragraph_containers:
            if line.element.block in _CONTAINER_TAGS - {"td"}:
                yield index


def _find_copyright_footer_lines(lines: list[Line]) -> Iterator[int]:
    """Yield the indices of trailing copyright lines. Without containers, only the wording identifies a footer."""
    for index, line in reversed(list(enumerate(lines))):
        if not line.element.doubts:
            if line.container.parent or not _COPYRIGHT_NOTICE_PATTERN.fullmatch(
                line.text
            ):
                return
            yield index


def _find_comment_lines(lines: list[Line]) -> Iterator[int]:
    """Yield the line indices from a comments subheading to the end of its enclosing element.

    User comments come last in that element. If a regular heading of the same or a higher level follows, the section
    is treated as part of the main content instead.
    """
    start, enclosing = 0, None
    for index, line in enumerate(lines):
        if enclosing and not enclosing.holds(line.element):
            yield from range(start, index)
            enclosing = None
        is_comments_heading = (
            line.heading > "h1" and _COMMENTS_HEADING_PATTERN.fullmatch(line.text)
        )
        if (
            enclosing
            and "h1" <= line.heading <= lines[start].heading
            and not (is_comments_heading or line.element.doubts)
        ):
            enclosing = None
        elif is_comments_heading and index and not enclosing:
            start, enclosing = index, line.element
            while enclosing.heading:
                enclosing = enclosing.parent
    yield from range(start, len(lines) if enclosing else 0)


def _parse_html(page: str) -> tuple[list[Element], list[list[tuple[str, Element]]]]:
    """Return all elements in document order, root first, and the (text, element) pairs of each block."""
    current = Element()
    current.container = current
    elements = [current]
    blocks = [[]]
    open_tags = Counter()
    position = 0

    def add_text(source: str) -> None:
        if current.unseen:
            return
        text = (
            html.unescape(_OVERLONG_CHARREF_PATTERN.sub(r"&#\1", source))
            if "&" in source
            else source
        )
        blocks[-1].append((text, current))
        current.chars += 0 if current.in_link else len(text.strip())

    def close_tag(tag: str) -> Element:
        element = current
        while element.tag != tag:
            open_tags[element.tag] -= 1
            element = element.parent
        open_tags[tag] -= 1
        return element.parent

    for match in _MARKUP_PATTERN.finditer(page):
        if match.start() > position:
            add_text(page[position : match.start()])
        position, tag = match.end(), (match[3] or "").lower()
        if tag in _BLOCK_TAGS:
            blocks.append([])
            if open_tags["p"] and tag != "br":
                current = close_tag("p")
        if match[2]:
            # A stray inline end tag must not close the enclosing block.
            if open_tags[tag] and (
                tag in _BLOCK_TAGS or current.tag not in _BLOCK_TAGS
            ):
                current = close_tag(tag)
        elif (
            tag
            and tag not in _NEVER_OPENED_TAGS
            and not (match[4].endswith("/") and tag not in _BLOCK_TAGS and tag != "a")
        ):
            if tag == current.tag and tag in ("li", "td", "a"):
                current = close_tag(tag)
            elements.append(current := _create_element(tag, match[4], current))
            open_tags[tag] += 1
    add_text(page[position:])
    return elements, [block for block in blocks if block]


def _create_element(tag: str, source: str, parent: Element) -> Element:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(source)
    }
    has_hidden_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    element = Element(
        tag,
        attributes.get("class", ""),
        parent,
        furniture=_is_furniture(tag, attributes, parent),
        unseen=parent.unseen
        or tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(has_hidden_style),
        in_code=parent.in_code or tag in ("pre", "code"),
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        in_main=parent.in_main or tag == "main",
        in_article=parent.in_article or tag == "article",
        named_article=any(
            name in _ARTICLE_NAMES for name in attributes.get("class", "").split()
        ),
        block=tag if tag in _BLOCK_TAGS else parent.block,
        heading=tag if tag in _HEADING_TAGS else parent.heading,
        holds_title=tag == "h1",
        holds_main=tag == "main",
    )
    # Elements inside an article, and sections without attributes, inherit their parent's container.
    is_container = (
        tag in _CONTAINER_TAGS
        and not parent.in_article
        and (tag != "section" or attributes)
    )
    element.container = element if is_container else parent.container
    return element


def _is_furniture(tag: str, attributes: dict[str, str], parent: Element) -> bool:
    """Check for boilerplate. A header in the content is exempt (it holds the title); a nested article is a comment."""
    in_content = parent.in_article or parent.in_main or parent.named_article
    exempt_names = {"header"} if in_content else set()
    if (tag in _BOILERPLATE_TAGS and tag not in exempt_names) or (
        tag == "article" and parent.in_article
    ):
        return True
    if not attributes or parent.in_code:
        return False
    if (
        tag == "section"
        and in_content
        and not _BOILERPLATE_NAME_PATTERN.fullmatch(attributes.get("id", ""))
    ):
        # Content section ids are generated from their headings, so they can contain any word.
        attributes = attributes | {"id": ""}
    names = " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    keywords = set(
        _BOILERPLATE_NAME_PATTERN.findall(
            _DESCRIPTIVE_NAME_PATTERN.sub(
                "", _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
            )
        )
    )
    return tag not in _HEADING_TAGS and bool(keywords - exempt_names)
