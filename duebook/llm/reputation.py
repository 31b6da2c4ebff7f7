"""URL filtering based on explicit rules and empirical-Bayes host reputation.

The model is hierarchical: a host's bad-page rate has a beta prior centred on the rate of its registered domain,
the domain's on that of its public suffix, and the suffix's on the global rate. Prior strengths are estimated from
the data: the more siblings vary beyond sampling noise, the weaker the prior. As a result, two bad pages do not
block a host on an otherwise good domain, and a new host on a bad domain is flagged before any of its pages
are labelled.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from statistics import NormalDist
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from duebook.functions.text import literal
from duebook.llm.addresses import (
    PARENT_LEVELS,
    PUBLIC_SUFFIXES,
    extract_host,
    get_level_hierarchy,
    extract_path,
    extract_hostname,
    with_domain_levels,
)
from duebook.llm.columns import with_struct_fields, join_results, named_struct
from duebook.llm.tasks import materialise_with_cleanup
from duebook.operators.frames import with_columns, project, summarise
from duebook.operators.joins import follow
from duebook.sources.scratch import materialise

# Prior strength is a pseudo-count of pages. The default applies when a level has no siblings to compare.
WEAKEST_PRIOR = 1.0
DEFAULT_PRIOR = 10.0
STRONGEST_PRIOR = 1000.0


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for a host and all its subdomains, matching paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __str__(self) -> str:
        return self.host + self.path


def compute_host_reputation(
    pages: DataFrame,
    confidence: float = 0.95,
    public_suffixes: Collection[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Estimate the posterior bad-page rate from pages (`url`, boolean `bad`), returning one row per `host`.

    `bad_rate` is the posterior mean. `bad_rate_floor` is its one-sided lower bound at the given `confidence`, using
    a normal approximation that includes uncertainty from the parent levels. A null `bad` marks an unlabelled page:
    it adds no evidence, but its host still gets a row. Duplicate rows are each counted, and URLs without a host
    are grouped under the empty host. Empty input returns an empty DataFrame.
    """
    return materialise_with_cleanup(
        pages.sparkSession,
        lambda: _estimate_reputation(pages, confidence, public_suffixes),
    )


def classify_urls(
    pages: DataFrame,
    reputation: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the host's reputation, the matching `rule` and a `verdict`.

    The longest matching rule takes precedence; ties go to the longer host, then to "block". If no rule matches,
    a page is blocked when its host's `bad_rate_floor` exceeds `max_bad_rate`. Hosts missing from `reputation` are
    allowed. A null URL, or one without `://`, has an empty host and path. URLs are parsed in full regardless of
    length, and empty input returns an empty DataFrame.
    """
    scored_pages = join_results(
        pages,
        extract_hostname("url"),
        project(reputation, "bad_rate", "bad_rate_floor", key="host"),
    )
    parsed_pages = with_struct_fields(
        scored_pages,
        expr(named_struct(host=extract_host("url"), path=extract_path("url"))),
    )
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(str(rule)), len(rule.host), rule.verdict),
        reverse=True,
    )
    when_clauses = " ".join(
        f"WHEN endswith('.' || host, {literal('.' + rule.host)}) AND startswith(path, {literal(rule.path)}) "
        f"THEN {named_struct(rule=literal(str(rule)), verdict=literal(rule.verdict))}"
        for rule in sorted_rules
    )
    fallback_expr = named_struct(
        rule="string(NULL)",
        verdict=f"IF(bad_rate_floor > {max_bad_rate!r}D, 'block', 'allow')",
    )
    return with_struct_fields(
        parsed_pages,
        expr(
            f"CASE {when_clauses} ELSE {fallback_expr} END" if rules else fallback_expr
        ),
    )


def prior_strength(page_counts: DataFrame, parent_level: str) -> float:
    """Estimate the strength of the beta prior at `parent_level` from its children's `pages` and `bad_pages`.

    An ANOVA pooled across all parents gives the intraclass correlation between two pages of the same child,
    and a beta prior of strength s implies a correlation of 1 / (s + 1).
    """
    parent_stats = summarise(
        page_counts.filter("pages > 0"),
        [parent_level],
        between="sum(bad_pages * bad_pages / pages) - pow(sum(bad_pages), 2) / sum(pages)",
        within="sum(bad_pages - bad_pages * bad_pages / pages)",
        between_freedom="count(*) - 1",
        within_freedom="sum(pages) - count(*)",
        size="sum(pages) - sum(pages * pages) / sum(pages)",
    )
    totals = summarise(
        parent_stats,
        [],
        **{name: f"coalesce(sum({name}), 0)" for name in parent_stats.columns[1:]},
    ).first()
    if totals.between_freedom < 1 or totals.within_freedom < 1:
        return DEFAULT_PRIOR
    within_variance = totals.within / totals.within_freedom
    between_variance = (
        totals.between - totals.between_freedom * within_variance
    ) / totals.size
    return (
        STRONGEST_PRIOR
        if between_variance * STRONGEST_PRIOR <= within_variance
        else max(within_variance / between_variance, WEAKEST_PRIOR)
    )


def _estimate_reputation(
    pages: DataFrame, confidence: float, public_suffixes: Collection[str]
) -> DataFrame:
    page_labels = project(pages, "bad", host=extract_hostname("url"))
    host_counts = summarise(
        page_labels,
        ["host"],
        pages="double(count(bad))",
        bad_pages="double(count_if(bad))",
    )
    counts_by_level = {
        "host": materialise(with_domain_levels(host_counts, public_suffixes))
    }
    strengths = {}
    for level, parent_level in PARENT_LEVELS.items():
        strength = strengths[level] = (
            f"{prior_strength(counts_by_level[level], parent_level)!r}D"
        )
        # A child's pages are correlated, so it adds an effective sample size of at most strength + 1 to its parent.
        weight = f"({strength} + 1) / ({strength} + pages)"
        weighted_sums = {
            name: f"sum({name} * {weight})" for name in ("pages", "bad_pages")
        }
        counts_by_level[parent_level] = materialise(
            summarise(
                counts_by_level[level],
                get_level_hierarchy(parent_level),
                **weighted_sums,
            )
        )

    posterior = _update_posterior(
        with_columns(counts_by_level["web"], prior="0.5D", doubt="0D"), "2D"
    )
    for level, parent_level in reversed(PARENT_LEVELS.items()):
        priors = project(posterior, parent_level, prior="bad_rate", doubt="variance")
        posterior = _update_posterior(
            follow(counts_by_level[level], priors, [parent_level]), strengths[level]
        )
    return project(
        posterior,
        *PARENT_LEVELS,
        "bad_rate",
        bad_rate_floor=f"greatest(0, bad_rate - {NormalDist().inv_cdf(confidence)!r}D * sqrt(variance))",
        labelled_pages="bigint(pages)",
        bad_pages="bigint(bad_pages)",
    )


def _update_posterior(page_counts: DataFrame, strength: str) -> DataFrame:
    posterior_means = with_columns(
        page_counts, bad_rate=f"({strength} * prior + bad_pages) / ({strength} + pages)"
    )
    beta_variance = f"bad_rate * (1 - bad_rate) / ({strength} + pages + 1)"
    return with_columns(
        posterior_means,
        variance=f"{beta_variance} + pow({strength} / ({strength} + pages), 2) * doubt",
    )
