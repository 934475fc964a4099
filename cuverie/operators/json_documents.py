"""Parse JSON documents with an unknown schema, which ``from_json`` cannot do without reformatting their numbers."""

import json
import re
import sys
from collections import Counter, defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from cuverie.schemas import LONG, TEXT, record

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TYPE_NAMES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_STRING_OR_WHITESPACE = re.compile(r'("[^"\\]*(?:\\.[^"\\]*)*")|\s+')


def json_paths(column: str) -> Column:
    """Count the values below the root as (path, json_type, values) entries; null unless the input is a valid object.

    Paths are dot-separated keys, with ``[]`` denoting array elements.
    """
    return _apply_document_udf(
        _count_values, record(path=TEXT, json_type=TEXT, values=LONG), column
    )


def json_members(column: str) -> Column:
    """Return a (field, value) entry for each top-level key, or null unless the document is a valid JSON object.

    Strings are decoded, nulls stay null, and other values keep their source text without insignificant whitespace.
    A duplicate key keeps its last value.
    """
    return _apply_document_udf(_list_members, record(field=TEXT, value=TEXT), column)


def _apply_document_udf(
    parse: Callable[[str], list[tuple] | None], entry_schema: StructType, column: str
) -> Column:
    arrow_type = to_arrow_type(ArrayType(entry_schema))

    @F.arrow_udf(ArrayType(entry_schema))
    def parse_documents(documents: pa.Array) -> pa.Array:
        return pa.array([parse(document.as_py()) for document in documents], arrow_type)

    return parse_documents(column)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_json_object(text: str | None) -> dict | None:
    try:
        root = json.loads(text, parse_int=float, parse_constant=_reject_constant)
    except (TypeError, ValueError, RecursionError):
        return None
    return root if isinstance(root, dict) else None


def _sanitize_surrogates(text: str | None) -> str | None:
    """Replace lone surrogates, which JSON escapes allow but UTF-8 cannot encode."""
    return text and text.encode(errors="replace").decode()


def _count_values(text: str | None) -> list[tuple] | None:
    if (root := _parse_json_object(text)) is None:
        return None
    counts = Counter()
    stack = [(key, [member]) for key, member in root.items()]
    while stack:
        path, values = stack.pop()
        members, elements = defaultdict(list), []
        for value in values:
            counts[path, type(value)] += 1
            if isinstance(value, dict):
                for key, member in value.items():
                    members[key].append(member)
            elif isinstance(value, list):
                elements += value
        stack += [
            (f"{path}.{key}", member_values) for key, member_values in members.items()
        ]
        if elements:
            stack.append((f"{path}[]", elements))
    return [
        (_sanitize_surrogates(path), _TYPE_NAMES[value_type], count)
        for (path, value_type), count in counts.items()
    ]


def _list_members(text: str | None) -> list[tuple] | None:
    if (root := _parse_json_object(text)) is None:
        return None
    text = _STRING_OR_WHITESPACE.sub(r"\1", text)
    decoder = json.JSONDecoder(parse_int=float)
    members, end = {}, 0
    while root and text[end] != "}":
        key, colon_pos = decoder.raw_decode(text, end + 1)
        value, end = decoder.raw_decode(text, colon_pos + 1)
        members[_sanitize_surrogates(key)] = (
            _sanitize_surrogates(value)
            if isinstance(value, str | None)
            else text[colon_pos + 1 : end]
        )
    return list(members.items())
