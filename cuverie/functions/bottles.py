"""Cleaning rules for a raw bottle's name, origin, alcohol content and farming method."""

from cuverie.functions import text as T
from cuverie.functions.arrays import nth
from cuverie.functions.numbers import normalize_decimal_separator

# Keywords that identify a value containing " - " as a French region rather than "Country - Region".
FRENCH_REGION_WORDS = ("sud", "ouest", "rhône", "rhone", "alpes")

# The auction shop's placeholder for an unknown region.
UNKNOWN_REGION = "Autres régions"


def extract_base_name(name: str, ranking: str, vintage: str) -> str:
    """Truncate the name before its ranking and then before its vintage."""
    return T.substring_before(T.substring_before(name, ranking), vintage)


def without_size(name: str, litres: str) -> str:
    """Remove a label such as ``(75cl)`` from the name if it matches the bottle's size in whole centilitres."""
    volume = T.full_match_or_null(T.trim(litres), r"[0-9]+\.?[0-9]*|\.[0-9]+")
    size_label = (
        f"concat('(', try_cast(try_cast({volume} AS double) * 100 AS bigint), 'cl)')"
    )
    return f"replace({name}, coalesce({size_label}, ''), '')"


def without_case_note(name: str) -> str:
    """Truncate the name before an original wooden case (CBO) note."""
    return T.regex_replace(name, r"(?s)\((?:cbo|Cbo|CBO).*")


def origin(region: str) -> dict[str, str]:
    """Parse ``country`` and ``region`` from an auction region, formatted as ``Country - Region`` outside France."""
    trimmed = T.trim(region)
    is_foreign = f"contains({trimmed}, ' - ') AND NOT {T.contains_any(trimmed, FRENCH_REGION_WORDS)}"
    country, foreign_region = (
        T.title_case(T.trim(nth(T.regex_split(trimmed, " - "), i))) for i in (1, 2)
    )
    french_region = T.null_tokens(trimmed, [UNKNOWN_REGION])
    return {
        "country": f"CASE WHEN {is_foreign} THEN {country} WHEN {trimmed} <> '' THEN 'France' END",
        "region": f"CASE WHEN {is_foreign} THEN nullif({foreign_region}, {country}) ELSE {french_region} END",
    }


def strength(alcohol: str) -> str:
    """Convert ``13,5%`` to ``13.5`` by normalizing the decimal separator and dropping one trailing non-digit."""
    return T.regex_replace(normalize_decimal_separator(alcohol), r"[^0-9]\z")


def normalize_farming_method(viticulture: str) -> str:
    """Title-case and trim the farming method, treating a lone dash as null."""
    return T.trim(T.title_case(T.null_tokens(viticulture, ["-"])))
