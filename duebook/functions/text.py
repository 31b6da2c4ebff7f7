"""SQL literals, label comparison and blank-string handling.

A label is a categorical string such as an account, a stage or an attribute key. Label comparisons
ignore case and trailing spaces. A string is blank if it is null, empty or contains only spaces.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from decimal import Decimal

Scalar = str | int | Decimal | date | datetime | None


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return f"{value:f}" if isinstance(value, Decimal) else str(value)


def is_in(value: str, choices: Iterable[Scalar]) -> str:
    """Check whether the value exactly matches one of `choices`."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def label(text: str) -> str:
    """Normalize a label for comparison by lowercasing it and trimming trailing spaces."""
    return f"lower(rtrim({text}))"


def collate_label(text: str) -> str:
    """Apply a collation that ignores case and trailing spaces. Cheaper than `label` for only a few comparisons."""
    return f"collate({text}, 'UTF8_LCASE_RTRIM')"


def normalize_labels(*labels: str) -> list[str]:
    """Apply the same normalization as `label` to Python strings."""
    return [raw_label.rstrip(" ").lower() for raw_label in labels]


def matches_label(text: str, *labels: str) -> str:
    """Check whether the text matches one of `labels` after normalization. Returns null for null input."""
    normalized = normalize_labels(*labels)
    matches = is_in(label(text), normalized)
    if not all(map(str.isascii, normalized)):
        return matches
    # Lowercasing is the expensive step, so check the length first to rule out most rows.
    return f"({is_in(f'length(rtrim({text}))', sorted(set(map(len, normalized))))} AND {matches})"


def group_label(text: str) -> str:
    """Return the normalized label used as a grouping key in reports, with null mapped to ''."""
    return f"coalesce({label(text)}, '')"


def is_blank(text: str) -> str:
    """Check whether the text is blank. Never returns null."""
    return f"coalesce(rtrim({text}) = '', true)"


def null_if_blank(text: str, value: str | None = None) -> str:
    """Return null if the text is blank, otherwise `value`, which defaults to the text itself."""
    return f"IF(rtrim({text}) <> '', {value or text}, NULL)"


def first_match(cases: Mapping[Scalar, str], otherwise: Scalar = None) -> str:
    """Build a CASE expression that returns the first key of `cases` whose condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(result)}"
        for result, condition in cases.items()
    )
    return f"CASE {branches} ELSE {literal(otherwise)} END"
