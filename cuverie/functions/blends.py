"""Reading free-text grape blends such as ``70% Merlot, 30% Cabernet Franc``.

A blend is at most one column value long, so it is taken apart into an array within its row and needs no shuffle.
Both shops' parsers give components (share, grape_name, parse_error), the share as text with a decimal dot.
"""

from cuverie.functions import text as T
from cuverie.functions.numbers import (
    NUMBER_PATTERN,
    normalize_decimal_separator,
    format_mean,
)
from cuverie.functions.sql import literal

# A percentage share, with either a dot or a comma as the decimal separator.
SHARE_PATTERN = "[0-9]+(?:[.,][0-9]+)?"

# Boutique shop separators. The first always applies; the fallbacks apply in order to pieces with multiple percentages.
LIST_COMMA_PATTERN = "(?<![0-9]),(?![0-9])"
FALLBACK_SEPARATORS = ("(?<![0-9]),", "(?<!net)-(?![0-9])", " et ", r"\?")

# Delimiters between the grape names in a blend, for all shops.
SPELLING_SEPARATORS = "[0-9,;/%()?]+"

# Keyword that starts a trailing remark in the auction shop's blends.
BLENDING_REMARK = "assemblage"

SHARE_RANGE_PATTERN = "([0-9]+) *[à-] *([0-9]+) *%"

# Supported formats for a piece of a boutique blend, in order of precedence.
_SHARE_FIRST_PATTERN = rf"(?s)\A({NUMBER_PATTERN}) *%(.+)\z"
_SHARE_IN_BRACKETS_PATTERN = rf"(?s)\A(.+?)\(({NUMBER_PATTERN}) *% *\)"
_RANGE_FIRST_PATTERN = rf"(?s)\A{SHARE_RANGE_PATTERN}(.+)\z"
_SHARE_LAST_PATTERN = rf"(?s)\A(.*?)({NUMBER_PATTERN}) *%\z"

_STARTS_WITH_SHARE_PATTERN = rf"(?U)\A\s*{SHARE_PATTERN}\s*%"
_GUIDE_LINK_PATTERN = rf"(?:({SHARE_PATTERN}) *% *)?https?://[^\p{{IsWhite_Space}},]*?/cepage_([A-Za-z_-]+)\.jsp"


def _component_struct(
    share: str = "NULL", name: str = "NULL", parse_error: bool = False
) -> str:
    return f"named_struct('share', string({share}), 'grape_name', string({name}), 'parse_error', {parse_error})"


def _normalize_grape_name(name: str) -> str:
    return T.title_case(T.trim(T.replace_literal(name, "-", " ")))


def clean_blend_text(grape: str) -> str:
    """Trim the raw value and remove no-break spaces and tabs. Return null if the value is missing."""
    return T.regex_replace(T.present(grape), f"[{T.NO_BREAK_SPACE}\t]")


def extract_raw_spellings(grape: str) -> str:
    """Split a blend on digits and punctuation, without trimming the resulting tokens."""
    return T.regex_split(grape, SPELLING_SEPARATORS)


def has_multiple_shares(piece: str) -> str:
    return f"({T.occurrences(piece, '%')} > 1)"


def split_multi_share_parts(pieces: str, separator: str) -> str:
    """Split each piece that contains multiple percentages and flatten the result, preserving order."""
    parts = f"if({has_multiple_shares('piece')}, {T.regex_split('piece', separator)}, array(piece))"
    return f"flatten(transform({pieces}, piece -> {parts}))"


def split_boutique_blend(grape: str) -> str:
    """Split a blend into pieces with at most one percentage each, where its separators allow."""
    pieces = T.regex_split(clean_blend_text(grape), LIST_COMMA_PATTERN)
    for separator in FALLBACK_SEPARATORS:
        pieces = split_multi_share_parts(pieces, separator)
    return pieces


def boutique_components(grape: str) -> str:
    """Parse each piece into a component. Ranges are averaged, and unrecognized formats are flagged as parse errors."""

    def extract_group(pattern: str, group_index: int) -> str:
        return f"regexp_extract(piece, {literal(pattern)}, {group_index})"

    shares_and_name_groups = {
        _SHARE_FIRST_PATTERN: (extract_group(_SHARE_FIRST_PATTERN, 1), 2),
        _SHARE_IN_BRACKETS_PATTERN: (extract_group(_SHARE_IN_BRACKETS_PATTERN, 2), 1),
        _RANGE_FIRST_PATTERN: (
            format_mean(
                extract_group(_RANGE_FIRST_PATTERN, 1),
                extract_group(_RANGE_FIRST_PATTERN, 2),
            ),
            3,
        ),
        _SHARE_LAST_PATTERN: (extract_group(_SHARE_LAST_PATTERN, 2), 1),
    }
    when_clauses = " ".join(
        f"WHEN piece RLIKE {literal(pattern)} THEN {_component_struct(share, _normalize_grape_name(extract_group(pattern, name_group)))}"
        for pattern, (share, name_group) in shares_and_name_groups.items()
    )
    error_component = _component_struct(parse_error=True)
    normalized_pieces = f"transform({split_boutique_blend(grape)}, piece -> {T.trim(normalize_decimal_separator('piece'))})"
    return f"""transform({normalized_pieces}, piece -> CASE
        WHEN NOT contains(piece, '%') THEN {_component_struct(name=T.title_case("piece"))}
        WHEN {has_multiple_shares("piece")} THEN {error_component}
        {when_clauses}
        ELSE {error_component} END)"""


def strip_remark(text: str) -> str:
    """Remove the span from the first ``(`` to the last ``)``, unless it contains a percentage."""
    return T.regex_replace(text, r"\A([^(]*+)\([^%]*\)([^)]*+)\z", "$1$2")


def fix_percent_typos(grape: str) -> str:
    """Apply ``clean_blend_text`` and replace ``ù`` with ``%``, which shares its key on French keyboards."""
    return T.replace_literal(clean_blend_text(grape), "ù", "%")


def clean_auction_blend(grape: str) -> str:
    """Fix percent sign typos in an auction blend and strip its remarks."""
    return T.before(strip_remark(fix_percent_typos(grape)), BLENDING_REMARK)


def parse_auction_components(text: str) -> str:
    """Parse the output of ``clean_auction_blend`` into components. Percent signs are the only reliable delimiter.

    If the text starts with a share, each share belongs to the following name; otherwise to the name in the same piece.
    """

    def extract_name(piece: str, from_chars: str, to_chars: str) -> str:
        without_share = T.regex_replace(piece, rf"\A([^0-9]*+){SHARE_PATTERN}", "$1")
        return _normalize_grape_name(
            f"translate({without_share}, {literal(from_chars)}, {literal(to_chars)})"
        )

    pair_pattern = rf"\G[^%0-9]*+({SHARE_PATTERN})[^%]*+%(?=([^%]*))"
    shares_first = (
        f"zip_with({T.extract_all_groups(text, pair_pattern, 1)}, {T.extract_all_groups(text, pair_pattern, 2)}, "
        f"(share, piece) -> {_component_struct(normalize_decimal_separator('share'), extract_name('piece', '.', ''))})"
    )
    piece_share = normalize_decimal_separator(
        f"regexp_substr(piece, {literal(SHARE_PATTERN)})"
    )
    names_first = (
        f"transform(filter(split({text}, '%'), piece -> piece RLIKE '[0-9]'), "
        f"piece -> {_component_struct(piece_share, extract_name('piece', '(),.', '  '))})"
    )
    return f"""CASE
        WHEN NOT contains({text}, '%') THEN array({_component_struct(name=T.title_case(T.trim(text)))})
        WHEN {text} RLIKE {literal(_STARTS_WITH_SHARE_PATTERN)} THEN {shares_first}
        ELSE {names_first} END"""


def extract_linked_grapes(grape: str) -> str:
    """Extract (grape_name, share) structs from a blend given as links to a shop's grape guide."""
    return (
        f"zip_with({T.extract_all_groups(grape, _GUIDE_LINK_PATTERN, 2)}, {T.extract_all_groups(grape, _GUIDE_LINK_PATTERN, 1)}, (slug, share) -> "
        "named_struct('grape_name', translate(lower(slug), '-_', '  '), "
        f"'share', try_cast({normalize_decimal_separator('share')} AS double)))"
    )


def format_blend(shares: str, names: str) -> str:
    """Parallel lists as ``70_Merlot/30_Syrah``, a name without share standing alone; null if they are empty."""
    formatted = f"zip_with({shares}, {names}, (share, grape_name) -> concat_ws('_', share, grape_name))"
    return f"CASE WHEN size({shares}) > 0 THEN array_join({formatted}, '/') END"
