"""URL parsing: extract the host, path, registered domain and public suffix."""

from collections.abc import Collection
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from duebook.functions.text import is_in, literal
from duebook.operators.frames import with_columns

# Maps each level of the domain hierarchy to its parent. `web` is the root shared by all hosts.
PARENT_LEVELS = {"host": "domain", "domain": "suffix", "suffix": "web"}

# Public suffixes are any TLD, these hosting services, and these second-level domains under any country-code TLD.
PUBLIC_SUFFIXES = ("blogspot.com", "github.io", "wordpress.com")
COUNTRY_SECOND_LEVEL_DOMAINS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gouv",
    "gov",
    "ne",
    "net",
    "or",
    "org",
)

_HOST_AND_PATH_PATTERN = literal("://([^/?#]*)([^?#]*)")


def extract_host(url: str) -> str:
    """Extract the text after the first `://` up to `/`, `?` or `#`, lowercasing ASCII only. Returns '' if absent."""
    host = f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, 1)"
    return f"translate({host}, '{ascii_uppercase}', '{ascii_lowercase}')"


def extract_path(url: str) -> str:
    """Extract the path, excluding the query string and fragment. Returns '' if absent."""
    return f"regexp_extract(coalesce({url}, ''), {_HOST_AND_PATH_PATTERN}, 2)"


def extract_hostname(url: str) -> str:
    """Extract the host without user info, port or trailing dot."""
    return f"regexp_replace({extract_host(url)}, {literal(r'(?s)^.*@|\.?(:[0-9]*)?\z')}, '')"


def with_domain_levels(
    hosts_df: DataFrame, public_suffixes: Collection[str] = PUBLIC_SUFFIXES
) -> DataFrame:
    """Add the `domain`, `suffix` and `web` columns for each `host`.

    An IP address or single-label hostname is its own domain and has an empty suffix.
    """
    label_counts = sorted(
        {suffix.count(".") + 1 for suffix in public_suffixes}, reverse=True
    )
    branches = " ".join(
        f"WHEN {is_in(_last_host_labels(n), public_suffixes)} THEN {n}"
        for n in label_counts
    )
    no_suffix_re = literal(r"^([^.]*|[0-9.]+|\[.*)\z")
    cc_sld_re = literal(
        rf"(^|\.)({'|'.join(COUNTRY_SECOND_LEVEL_DOMAINS)})\.[a-z]{{2}}\z"
    )
    n_labels = f"CASE WHEN host RLIKE {no_suffix_re} THEN 0 {branches} WHEN host RLIKE {cc_sld_re} THEN 2 ELSE 1 END"
    return with_columns(
        with_columns(hosts_df, labels=n_labels),
        domain=f"IF(labels = 0, host, {_last_host_labels('labels + 1')})",
        suffix=_last_host_labels("labels"),
        web="0",
    ).drop("labels")


def get_level_hierarchy(level: str) -> list[str]:
    """Return a level followed by all its ancestors."""
    return (
        [level, *get_level_hierarchy(PARENT_LEVELS[level])]
        if level in PARENT_LEVELS
        else [level]
    )


def _last_host_labels(count: int | str) -> str:
    return f"substring_index(host, '.', -({count}))"
