"""Strict parsing of JSON columns using only built-in Spark functions.

Spark's parser ignores trailing content after the first value, reformats numbers, and returns the string "[1]" and
the array [1] identically. To avoid this, every string and number is rewritten as a marker-prefixed string before
parsing. Scalars then keep their original text and can be distinguished from containers. No input can produce an
unmarked string, so an unmarked sentinel appended to the document proves that the parser consumed all of it.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from duebook.functions.text import literal
from duebook.operators.frames import with_columns, project

_SCALAR_MARKER = "="
# A long match that fails and is retried at the next offset would take quadratic time. To prevent this, an unterminated
# string consumes the rest of the input, leaving its container unclosed, and a number cannot match right after a digit.
_STRING_PATTERN = r'"((?:[^"\\]++|\\(?s:.))*+)(?:"|\\?\z)'
_NUMBER_PATTERN = r"(?<!\d)((?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?))(?!\s*+:)"
_STRING_OR_NUMBER_PATTERN = f"{_STRING_PATTERN}|{_NUMBER_PATTERN}"
_JSON_OPTIONS = """map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'broken', 'maxStringLen', '2000000000')"""


def with_json_fields(
    df: DataFrame, json_col: str, paths: Mapping[str, str]
) -> DataFrame:
    """Extract the scalar at each dotted path as its original text, quoted or not. For duplicate keys, the last wins.

    A field is null if the document is invalid, or if the field is missing, null, an object or an array.
    """
    parsed, exprs_by_path = _with_marked_document(df, json_col), {(): "document"}
    split_paths = [tuple(path.split(".")) for path in paths.values()]
    for i, parent in enumerate(
        sorted({path[:depth] for path in split_paths for depth in range(len(path))})
    ):
        keys = sorted(
            {
                path[len(parent)]
                for path in split_paths
                if path[: len(parent)] == parent != path
            }
        )
        parsed = with_columns(
            parsed,
            **{
                f"object_{i}": _parse_json(
                    exprs_by_path[parent], _build_struct_schema(keys)
                )
            },
        )
        exprs_by_path |= {
            (*parent, key): f"object_{i}.`{_SCALAR_MARKER}{key}`" for key in keys
        }
    return project(
        parsed,
        *df.columns,
        **{
            name: _extract_scalar(exprs_by_path[path])
            for name, path in zip(paths, split_paths)
        },
    )


def with_json_objects(
    df: DataFrame, json_col: str, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Parse a JSON array of objects into `output_col`, keeping their scalar `keys`. Any other input yields null."""
    elements = _parse_json("document", "ARRAY<STRING>")
    is_object_array = f"startswith(document, '[') AND forall({elements}, element -> startswith(element, '{{'))"
    fields = ", ".join(
        f"{literal(key)}, {_extract_scalar(f'element.`{_SCALAR_MARKER}{key}`')}"
        for key in keys
    )
    objects = f"transform({_parse_json('document', f'ARRAY<{_build_struct_schema(keys)}>')}, element -> named_struct({fields}))"
    return project(
        _with_marked_document(df, json_col),
        *df.columns,
        **{output_col: f"IF({is_object_array}, {objects}, NULL)"},
    )


def _with_marked_document(df: DataFrame, json_col: str) -> DataFrame:
    """Add `document`, the JSON with marker-prefixed scalars, or null unless the input is exactly one valid value."""
    marked = f"regexp_replace({json_col}, {literal(_STRING_OR_NUMBER_PATTERN)}, {literal(f'"{_SCALAR_MARKER}$1$2"')})"
    wrapped = f"""concat('{{"parts": [', {marked}, ', "end"]}}')"""
    parsed = with_columns(
        df, wrapper=_parse_json(wrapped, "STRUCT<parts: ARRAY<STRING>, broken: STRING>")
    )
    is_valid = "wrapper.broken IS NULL AND get(wrapper.parts, 1) = 'end'"
    return with_columns(parsed, document=f"IF({is_valid}, get(wrapper.parts, 0), NULL)")


def _build_struct_schema(keys: Sequence[str]) -> str:
    return f"STRUCT<{', '.join(f'`{_SCALAR_MARKER}{key}`: STRING' for key in keys)}>"


def _parse_json(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, {literal(schema)}, {_JSON_OPTIONS})"


def _extract_scalar(value: str) -> str:
    return f"IF(startswith({value}, '{_SCALAR_MARKER}'), substring({value}, 2), IF({value} IN ('true', 'false'), {value}, NULL))"
