"""Numeric parsing of free text, and money arithmetic in integer cents.

A string parses to its numeric prefix, or 0 if it has none: '12 months' is 12, '1,500' is 1 and 'NA' is 0.
Blank strings and values that overflow the target type evaluate to null.
"""

from duebook.functions.text import null_if_blank

MONEY_TYPE = "DECIMAL(18,2)"

_INTEGER_PATTERN = r"^ *([+-]?[0-9]+)"
_DECIMAL_PATTERN = r"^ *([+-]?(?:[0-9]+(?:\.[0-9]+)?|\.[0-9]+))"


def _parse_leading_number(text: str, pattern: str, data_type: str) -> str:
    number = f"coalesce(nullif(regexp_extract({text}, r'{pattern}'), ''), '0')"
    return null_if_blank(text, f"try_cast({number} AS {data_type})")


def leading_integer(text: str) -> str:
    """Parse the numeric prefix as an int, truncating any fractional part."""
    return _parse_leading_number(text, _INTEGER_PATTERN, "INT")


def leading_decimal(text: str, data_type: str = MONEY_TYPE) -> str:
    """Parse the numeric prefix as a decimal, rounding half away from zero."""
    return _parse_leading_number(text, _DECIMAL_PATTERN, data_type)


def parse_bounded_int(text: str, upper_bound: int) -> str:
    """Parse the numeric prefix as an int. Returns 0 outside [0, `upper_bound`) and null for blank strings."""
    return null_if_blank(
        text,
        f"least(greatest({leading_integer(text)}, 0), {upper_bound}) % {upper_bound}",
    )


def to_cents(amount: str) -> str:
    """Convert an amount to bigint cents, which Spark sums several times faster than high-precision decimals."""
    return f"IF({amount} = 0, 0, CAST({amount} * 100 AS BIGINT))"


def from_cents(amount_in_cents: str, data_type: str = MONEY_TYPE) -> str:
    """Convert cents to a decimal amount."""
    return f"CAST(({amount_in_cents}) * 0.01 AS {data_type})"


def columns_from_cents(*names: str) -> dict[str, str]:
    """Map each column name to an expression that converts it from cents to a decimal amount."""
    return {name: from_cents(name) for name in names}


def sum_money(amount: str) -> str:
    """Sum decimal amounts, returning 0 if there are none."""
    return f"CAST(coalesce(sum({amount}), 0) AS {MONEY_TYPE})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"
