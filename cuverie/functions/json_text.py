"""JSON helpers beyond ``from_json``: completeness checks, lenient array parsing and preserved number formatting."""

from collections.abc import Sequence

from pyspark.sql.types import StructType

from cuverie.functions import text as T
from cuverie.functions.sql import literal

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"

# In valid JSON, a quote that follows a word character ends a string, and a colon after it makes that string a key.
_KEY_END_PATTERN = r'"(?<=\w")\s*:\s*'


def is_object(document: str) -> str:
    """Check that the text is one complete JSON object with no trailing content. Never returns null.

    Spark's parsers stop after the first value, so the text is wrapped in an array to force them to consume all of it.
    """
    trimmed = f"btrim({document}, ' \\t\\r\\n')"
    has_braces = f"{document} RLIKE '^\\\\s*[{{]' AND (endswith({document}, '}}') OR endswith({trimmed}, '}}'))"
    return f"coalesce({has_braces} AND json_array_length(concat('[', {document}, ']')) = 1, false)"


def is_valid_json(document: str) -> str:
    """Check that the text is exactly one strict JSON value of any type. Never returns null.

    The text is wrapped in an array, with a sentinel element appended to detect input that closes the array early.
    """
    strict_options = (
        "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
    )
    is_single_value = f"array_size(from_json(concat('[', {document}, ']'), 'array<string>', {strict_options})) = 1"
    return f"coalesce(json_array_length(concat('[', {document}, ',0]')) = 2 AND {is_single_value}, false)"


def parse_json_object(document: str, fields_ddl: str) -> str:
    """Parse a complete JSON object into a struct with the given fields. All array fields must be arrays of structs.

    Values of the wrong type become null. Inside an array Spark would discard the other elements too, so a document that
    doesn't match the schema is parsed again with scalar array elements replaced by null.
    """
    schema = literal(" ".join(f"{fields_ddl}, misfit string".split()))

    def parse(text: str) -> str:
        return f"from_json({text}, {schema}, map('columnNameOfCorruptRecord', 'misfit', 'allowSingleQuotes', 'false'))"

    scalar_pattern = (
        rf"\s*(?:{_STRING_PATTERN}|{_NUMBER_PATTERN}|true|false)(?=\s*[,\]])"
    )
    prefix_pattern = (
        rf'\G((?:{_STRING_PATTERN}|[^"\[,]++|[\[,](?!{scalar_pattern}))*+[\[,])'
    )
    repaired = T.regex_replace(document, prefix_pattern + scalar_pattern, "$1null")
    return f"transform(array({parse(document)}), found -> if(found.misfit IS NULL, found, {parse(repaired)}))[0]"


def prune_schema(schema: StructType, paths: Sequence[str]) -> StructType:
    """Prune the schema to the given dotted paths, so the parser skips other fields without materializing them.

    Spark prunes the schema automatically for a plain ``from_json``, but not for ``parse_json_object``.
    """
    pruned = StructType()
    for name in dict.fromkeys(path.partition(".")[0] for path in paths):
        nested_paths = [
            path.removeprefix(f"{name}.")
            for path in paths
            if path.startswith(f"{name}.")
        ]
        pruned.add(
            name,
            (
                schema[name].dataType
                if name in paths
                else prune_schema(schema[name].dataType, nested_paths)
            ),
        )
    return pruned


def quote_numbers(document: str) -> str:
    """Quote numeric field values so that parsing preserves formatting such as ``14.0`` and ``1.50``."""
    return T.regex_replace(
        document, f"({_KEY_END_PATTERN})({_NUMBER_PATTERN})", '$1"$2"'
    )


def replace_zeros_with_null(document: str, except_key: str) -> str:
    """Replace numeric zeros with null in every field but ``except_key``. The string ``"0"`` is left unchanged."""
    zero_pattern = r"-?0(?:\.0+)?(?:[eE][+-]?[0-9]+)?(?=\s*[,}])"
    # Match the quote first so that the expensive lookbehinds aren't evaluated at every character.
    return T.regex_replace(
        document, rf'"(?<=\w")(?<!"{except_key}")(\s*:\s*){zero_pattern}', '"$1null'
    )
