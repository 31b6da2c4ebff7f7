"""Date parsing, date keys and date arithmetic. Unparseable and invalid dates evaluate to null."""

from datetime import date, timedelta

from duebook.functions.text import literal

MONTH_NAMES = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_TIME_PATTERN = " [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ISO_DATE_PATTERN = rf"^{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}(?:{_TIME_PATTERN})?\z"
_COMPACT_DATE_PATTERN = rf"^({_YEAR_PATTERN})([0-9]{{2}})([0-9]{{2}})\z"
_DAY_FIRST_PATTERN = rf"^([0-9]{{2}})-([0-9]{{2}})-({_YEAR_PATTERN})({_TIME_PATTERN})\z"
_LONG_DATE_PATTERN = rf"^([0-9]{{1,2}}) ([A-Za-z]+), ?({_YEAR_PATTERN})\z"


def _parse_timestamp(text: str, iso_replacements: dict[str, str]) -> str:
    """Parse an ISO timestamp. `iso_replacements` maps other formats' regexes to replacements that produce ISO."""
    branches = " ".join(
        f"WHEN {text} RLIKE r'{pattern}' THEN regexp_replace({text}, r'{pattern}', '{replacement}')"
        for pattern, replacement in iso_replacements.items()
    )
    return f"try_cast(CASE WHEN {text} RLIKE r'{_ISO_DATE_PATTERN}' THEN {text} {branches} END AS TIMESTAMP_NTZ)"


def parse_year_first_timestamp(text: str) -> str:
    """Strictly parse `yyyyMMdd`, `yyyy-MM-dd` or `yyyy-MM-dd HH:mm:ss`. The time defaults to midnight."""
    return _parse_timestamp(text, {_COMPACT_DATE_PATTERN: "$1-$2-$3"})


def year_first_date(text: str) -> str:
    """Parse a date in any format accepted by `parse_year_first_timestamp`."""
    return f"CAST({parse_year_first_timestamp(text)} AS DATE)"


def mixed_time(text: str) -> str:
    """Parse a timestamp in `dd-MM-yyyy HH:mm:ss` or any supported year-first format."""
    return _parse_timestamp(
        text, {_COMPACT_DATE_PATTERN: "$1-$2-$3", _DAY_FIRST_PATTERN: "$3-$2-$1$4"}
    )


def parse_long_date(text: str) -> str:
    """Parse a date such as '5 March,2021' or '05 March, 2021', ignoring case."""
    day, month_name, year = (
        f"regexp_extract({text}, r'{_LONG_DATE_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    month = f"array_position(array({', '.join(map(literal, MONTH_NAMES))}), lower({month_name}))"
    return f"try_cast(concat({year}, '-', string({month}), '-', {day}) AS DATE)"


def month_key(date_expr: str) -> str:
    """Format a date or timestamp as `yyyyMM`."""
    return f"date_format(CAST({date_expr} AS DATE), 'yyyyMM')"


def day_key(date_expr: str) -> str:
    """Format a date or timestamp as `yyyyMMdd`."""
    return f"date_format(CAST({date_expr} AS DATE), 'yyyyMMdd')"


def format_long_date(date_expr: str) -> str:
    """Format a date in the style '05 March, 2021'."""
    return f"date_format({date_expr}, 'dd MMMM, yyyy')"


def half_hour_key(ts: str) -> str:
    """Format a timestamp as `yyyyMMddHH` followed by 00 or 30. All of minute 30 falls in the 00 bucket."""
    return f"concat({day_key(ts)}, lpad(string(hour({ts})), 2, '0'), IF(minute({ts}) > 30, '30', '00'))"


def epoch_month(date_expr: str) -> str:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def try_add_months(date_expr: str, months: str) -> str:
    """Add months to a date, clamping to month end. Returns null outside the years 1 to 9999."""
    in_range = (
        f"{epoch_month(date_expr)} + bigint({months}) BETWEEN 12 AND 9999 * 12 + 11"
    )
    return f"add_months({date_expr}, IF({in_range}, {months}, NULL))"


def shift_day_key(text: str, days: int | str) -> str:
    """Add `days` to a year-first date string and format it as `yyyyMMdd`. Returns null outside the years 1 to 9999."""
    shifted = f"date_add({year_first_date(text)}, {days})"
    return f"IF(year({shifted}) BETWEEN 1 AND 9999, {day_key(shifted)}, NULL)"


def within_lookback(date_expr: str, as_of: date, days: int) -> str:
    """Check whether a date is on or after `as_of` minus `days`. True for future dates, false for null."""
    return f"coalesce(CAST({date_expr} AS DATE) >= {literal(as_of - timedelta(days))}, false)"


def minutes_between(start: str, end: str) -> str:
    """Return the number of whole minutes between two `TIMESTAMP_NTZ` values."""
    return f"(({end} - {start}) DIV INTERVAL '1' MINUTE)"


def years_between(start: str, end: date) -> str:
    """Return the number of whole years from `start` to `end`."""
    return f"int(({end:%Y%m%d} - int({day_key(start)})) DIV 10000)"
