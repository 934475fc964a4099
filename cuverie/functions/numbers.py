"""SQL expressions to parse and format numbers in shop text. Invalid input yields null, never an error."""

from cuverie.functions import text as T

NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
INTEGER_PATTERN = "[+-]?[0-9]+"


def normalize_decimal_separator(text: str) -> str:
    return T.replace_literal(text, ",", ".")


def digits_or_null(text: str) -> str:
    return T.full_match_or_null(text, "[0-9]+")


def parse_integer(text: str, sql_type: str = "bigint") -> str:
    return f"try_cast({T.full_match_or_null(text, INTEGER_PATTERN)} AS {sql_type})"


def _normalize_number_text(text: str, drop_chars: str = "") -> str:
    """Remove whitespace and ``drop_chars``, and replace commas with dots."""
    return normalize_decimal_separator(T.without(text, T.WHITE_SPACE + drop_chars))


def _null_if_zero(number: str) -> str:
    return f"nullif({number}, 0D)"


def price_eur(text: str) -> str:
    """Parse a price such as ``26,80 €``; null unless it is positive."""
    return _null_if_zero(
        f"try_cast({T.full_match_or_null(_normalize_number_text(text, '€'), NUMBER_PATTERN)} AS double)"
    )


def litres(text: str) -> str:
    """Parse a bottle size such as ``0.75L``, ``75 cl`` or ``75`` into litres; null unless it is positive."""
    size = _normalize_number_text(text)
    amount = T.extract_group(size, rf"(?i)\A({NUMBER_PATTERN})(?:l|cl)?\z")
    return _null_if_zero(
        f"try_cast({amount} AS double) / if({T.fits(size, f'(?i){NUMBER_PATTERN}l')}, 1, 100)"
    )


def alcohol_percent(text: str) -> str:
    """Parse an alcohol content such as ``13``, ``14°`` or ``12,5 % vol.``."""
    abv = T.extract_group(
        _normalize_number_text(text), rf"\A({NUMBER_PATTERN})(?:[%°]|\z)"
    )
    return f"try_cast({abv} AS double)"


def year(text: str) -> str:
    """Parse a year; null unless the text is exactly four digits."""
    return f"try_cast({T.full_match_or_null(text, '[0-9]{4}')} AS int)"


def format_decimal(number: str) -> str:
    """Format a decimal of non-zero scale without trailing zeros, keeping at least one decimal place."""
    return T.regex_replace(f"cast({number} AS string)", r"(\.[0-9]+?)0*\z", "$1")


def format_double(number: str) -> str:
    """Format a double as the shortest string that round-trips, with at least one decimal place and no exponent."""
    large, small = (
        format_decimal(f"try_cast({number} AS decimal(38, {scale}))")
        for scale in (12, 37)
    )
    # Spark uses scientific notation for magnitudes of at least 1e7 or below 1e-3.
    magnitude = f"abs({number})"
    fixed_point = f"CASE WHEN {magnitude} >= 1e7 THEN {large} WHEN {magnitude} BETWEEN 1e-20 AND 1e-3 THEN {small} END"
    return f"coalesce({fixed_point}, cast({number} AS string))"


def bare_litres(text: str) -> str:
    """Strip the litre unit, so ``0.75L`` becomes the string ``0.75``."""
    return T.replace_literal(text, "L", "")


def centilitres_to_litres(text: str) -> str:
    """Convert a size such as ``75 cl`` to the string ``0.75``; null unless the amount is a positive integer."""
    amount = T.full_match_or_null(
        T.trim(T.replace_literal(text, "cl", "")), "0*[1-9][0-9]*"
    )
    return format_decimal(f"try_cast({amount} AS decimal(34, 0)) * 0.01")


def format_mean(low: str, high: str) -> str:
    """Format the mean of two integer strings, such as ``35`` or ``35.5``."""
    mean = f"(try_cast({low} AS decimal(34, 0)) + try_cast({high} AS decimal(34, 0))) * 0.5"
    return T.replace_literal(f"cast({mean} AS string)", ".0", "")


def unit_price(lot_price: str, quantity: str) -> str:
    """Compute the price per bottle from a lot's price (``1 250``) and quantity (``6``, a no-break space, a unit)."""
    total_price = parse_integer(T.trim(T.replace_literal(lot_price, " ", "")), "double")
    bottle_count = parse_integer(
        T.trim(T.before(T.trim(quantity), T.NO_BREAK_SPACE)), "double"
    )
    return f"try_divide({total_price}, {bottle_count})"
