"""SQL expressions to trim, split and normalize text."""

import unicodedata
from collections.abc import Iterable

from cuverie.functions.arrays import first, nth
from cuverie.functions.sql import literal, literal_list

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0" + "".join(
    map(chr, [0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
NO_BREAK_SPACE = "\xa0"

# Strings that represent a missing value in the raw tables.
NULL_PLACEHOLDERS = ("", "None", "NULL", "empty")

# Letters with no Unicode decomposition, mapped to their two-letter ASCII equivalents.
LIGATURES = {"œ": "oe", "æ": "ae", "ß": "ss"}

_COMBINING_ACCENTS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_base_letter_map() -> dict[str, str]:
    """Map each accented lowercase Latin, Greek or Cyrillic letter to its base letter."""
    base_letters = {}
    for letter in map(chr, [*range(0x00C0, 0x0530), *range(0x1E00, 0x1F00)]):
        base, *accents = unicodedata.normalize("NFD", letter)
        if accents and letter.islower():
            base_letters[letter] = base
    return base_letters


_BASE_LETTERS = _build_base_letter_map()


def trim(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; SQL's built-in ``trim`` only strips spaces."""
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def replace_literal(text: str, old: str, new: str) -> str:
    return f"replace({text}, {literal(old)}, {literal(new)})"


def without(text: str, characters: str) -> str:
    return f"translate({text}, {literal(characters)}, '')"


def regex_replace(text: str, pattern: str, replacement: str = "") -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def fits(text: str, pattern: str) -> str:
    """Check whether the pattern matches the whole text."""
    return f"({text} RLIKE " + literal(rf"\A(?:{pattern})\z") + ")"


def full_match_or_null(text: str, pattern: str) -> str:
    """Return the text if it is non-empty and fully matches the pattern, otherwise null."""
    return f"regexp_substr({text}, " + literal(rf"\A(?:{pattern})\z") + ")"


def extract_all_groups(text: str, pattern: str, group_index: int = 1) -> str:
    """Extract a capture group from every match; group 0 is the entire match."""
    return f"regexp_extract_all({text}, {literal(pattern)}, {group_index})"


def extract_group(text: str, pattern: str, group_index: int = 1) -> str:
    """Extract a capture group from the first match. Unlike ``regexp_extract``, no match yields null rather than ''."""
    return first(extract_all_groups(text, pattern, group_index))


def regex_split(text: str, pattern: str) -> str:
    return f"split({text}, {literal(pattern)})"


def occurrences(text: str, character: str) -> str:
    return f"(length({text}) - length({replace_literal(text, character, '')}))"


def null_tokens(text: str, tokens: Iterable[str] = NULL_PLACEHOLDERS) -> str:
    """Replace the text with null if it exactly matches one of the tokens."""
    return f"CASE WHEN {text} NOT IN ({literal_list(tokens)}) THEN {text} END"


def present(text: str) -> str:
    """Trim the text and convert missing-value placeholders to null."""
    return null_tokens(trim(text))


def first_non_empty(*expressions: str) -> str:
    """Return the first expression that is neither null nor empty, falling back to the last one."""
    *preferred, fallback = expressions
    return (
        "coalesce("
        + ", ".join([*(f"nullif({expr}, '')" for expr in preferred), fallback])
        + ")"
    )


def quotes_to_spaces(text: str) -> str:
    return replace_literal(text, "'", " ")


def title_case(text: str) -> str:
    """Capitalize each run of letters and lowercase the rest, so ``d'aunis`` becomes ``D'Aunis``."""
    runs = extract_all_groups(text, r"\p{L}+\P{L}*|\P{L}+", 0)
    return f"array_join(transform({runs}, run -> initcap(run)), '')"


def lower_unaccented(
    text: str, replacements: dict[str, str] | None = None, dropped: str = ""
) -> str:
    """Lowercase, strip accents and expand ligatures. Other characters can be replaced or dropped in the same pass."""
    char_map = _BASE_LETTERS | (replacements or {})
    from_chars = "".join(char_map) + dropped + _COMBINING_ACCENTS
    to_chars = "".join(char_map.values())
    result = f"translate(lower({text}), {literal(from_chars)}, {literal(to_chars)})"
    for ligature, letters in LIGATURES.items():
        result = replace_literal(result, ligature, letters)
    return result


def fold(text: str) -> str:
    """The form in which names are compared: plain lower case, ``_`` and ``-`` as spaces, no dots, trimmed."""
    return trim(lower_unaccented(text, {"_": " ", "-": " "}, dropped="."))


def slug(text: str) -> str:
    """Lowercase, strip accents and replace spaces with underscores; hyphens and dots are preserved."""
    return lower_unaccented(text, {" ": "_"})


def words(text: str) -> str:
    """Tokenize the lowercased, unaccented text into runs of ASCII letters and digits."""
    return extract_all_groups(lower_unaccented(text), "[a-z0-9]+", 0)


def contains_any(text: str, keywords: Iterable[str]) -> str:
    """Check case-insensitively whether the text contains any of the keywords, which must be lowercase."""
    return (
        f"(lower({text}) RLIKE "
        + literal("|".join(rf"\Q{keyword}\E" for keyword in keywords))
        + ")"
    )


def before(text: str, delimiter: str) -> str:
    """Return the substring before the first ``delimiter``, or the whole text if there is none."""
    return f"substring_index({text}, {literal(delimiter)}, 1)"


def substring_after_last(text: str, delimiter: str) -> str:
    """Return the substring after the last ``delimiter``, or the whole text if there is none."""
    return f"substring_index({text}, {literal(delimiter)}, -1)"


def substring_before(text: str, delimiter_expr: str) -> str:
    """Return the substring before the first occurrence of an expression, or the whole text if that is null or empty."""
    return f"CASE WHEN {delimiter_expr} <> '' THEN substring_index({text}, {delimiter_expr}, 1) ELSE {text} END"


def drop_first_character(text: str) -> str:
    return f"substring({text}, 2)"


def parse_label_value(line: str) -> str:
    """Parse a ``label : value`` line into a struct. Any other line becomes the value, with a null label."""
    parts = regex_split(line, " : ")
    return (
        f"CASE WHEN size({parts}) = 2 THEN named_struct('label', {nth(parts, 1)}, 'value', {nth(parts, 2)}) "
        f"ELSE named_struct('label', NULL, 'value', {line}) END"
    )
