"""SQL expressions to build and parse URLs."""

from cuverie.functions import text as T
from cuverie.functions.sql import literal


def prefix_url(prefix: str, href: str) -> str:
    return f"concat({literal(prefix)}, {href})"


def without_query(url: str) -> str:
    return T.before(url, "?")


def folder(url: str) -> str:
    """Return the URL up to and including its last slash."""
    return f"regexp_extract({url}, '(?s)^.*/', 0)"


def absolute(href: str, page_url: str) -> str:
    """Resolve a root-relative link against the page's scheme and host, if present. Other links are unchanged."""
    origin = f"coalesce(regexp_extract({page_url}, '^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]+', 0), '')"
    return f"CASE WHEN {href} RLIKE '^/(?!/)' THEN concat({origin}, {href}) ELSE {href} END"


def with_http(address: str) -> str:
    """Add the http scheme to a protocol-relative URL such as ``//host/picture.png``."""
    return prefix_url("http://", T.regex_replace(address, "^/+"))


def lot_id(url: str) -> str:
    """Extract the auction shop's lot ID: the part of the last path segment before its second hyphen."""
    return f"substring_index({T.substring_after_last(url, '/')}, '-', 2)"
