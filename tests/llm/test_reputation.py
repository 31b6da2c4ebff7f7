import random

import pytest

from duebook.llm import jobs, reputation
from duebook.llm.addresses import with_domain_levels
from duebook.llm.reputation import (
    STRONGEST_PRIOR,
    Rule,
    compute_host_reputation,
    classify_urls,
    prior_strength,
)
from tests.building import make_df, rows
from tests.llm.building import add_conflicting_columns

PAGES_SCHEMA = "url STRING, bad BOOLEAN"


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "https://WWW.Example.NET/en/a?x=/de/": (
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/a#top": ("example.net", "/EN/a", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://b.org/fr/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "://net/": ("net", "/", "net/", "block"),
        "http://internet/": ("internet", "/", None, "allow"),
        "ftp://É.example.com/de/\nx": (
            "É.example.com",
            "/de/\nx",
            "example.com/de/",
            "block",
        ),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://a.org/fr/": ("a.org", "/fr/", "org/fr/", "allow"),
        f"http://{'a' * 10**6}.net/{'b' * 10**6}": (
            f"{'a' * 10**6}.net",
            f"/{'b' * 10**6}",
            "net/",
            "block",
        ),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = add_conflicting_columns(
        make_df(spark, PAGES_SCHEMA, [(url, None) for url in [*expected, None]])
    )
    verdicts = classify_urls(
        pages_df, compute_host_reputation(pages_df), jobs.URL_RULES
    ).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in verdicts
    } == expected
    assert [row.key for row in verdicts] == ["mine"] * (len(expected) + 1)


def test_extracts_registered_domain_and_suffix_from_host(spark):
    expected = [
        ("", "", ""),
        ("10.0.0.1", "10.0.0.1", ""),
        ("a.b.example.com", "example.com", "com"),
        ("localhost", "localhost", ""),
        ("www.shop.co.uk", "shop.co.uk", "co.uk"),
        ("www.sklep.com.pl", "sklep.com.pl", "com.pl"),
    ]
    hosts_df = make_df(spark, "host STRING", [levels[:1] for levels in expected])
    assert rows(with_domain_levels(hosts_df), "host", "domain", "suffix") == expected


def test_host_reputation_combines_own_labels_with_sibling_hosts(spark):
    def make_pages(host: str, num_pages: int, num_bad: int) -> list[tuple]:
        return [(f"https://{host}/{n}", n < num_bad) for n in range(num_pages)]

    labelled = [
        page
        for d in range(8)
        for h in range(6)
        for page in make_pages(f"h{h}.good{d}.test", 30, (d + h) % 4)
    ]
    labelled += [
        page for h in range(6) for page in make_pages(f"h{h}.farm.test", 30, 28)
    ]
    labelled += make_pages("unlucky.good0.test", 2, 2) + make_pages(
        "user@Hacked.good1.test.:8080", 60, 55
    )
    unlabelled = [
        (f"https://{host}/", None)
        for host in ("new.farm.test", "new.good2.test", "hacked.good1.test")
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, labelled + unlabelled)
    verdicts_by_host = {
        row.host: row
        for row in classify_urls(pages_df, compute_host_reputation(pages_df)).collect()
    }

    blocked_hosts = {
        host for host, row in verdicts_by_host.items() if row.verdict == "block"
    }
    assert blocked_hosts == {
        host for host in verdicts_by_host if "farm" in host or "hacked" in host
    }
    assert (
        verdicts_by_host["unlucky.good0.test"].bad_rate_floor
        < 0.2
        < verdicts_by_host["unlucky.good0.test"].bad_rate
        < 0.6
    )
    assert verdicts_by_host["new.good2.test"].bad_rate < 0.1
    assert (
        verdicts_by_host["new.farm.test"].bad_rate_floor
        < verdicts_by_host["h0.farm.test"].bad_rate_floor
    )


def test_rule_length_ties_prefer_longer_host_then_block(spark):
    rules = [
        Rule("block", "test", "/a/"),
        Rule("allow", "a.test", "/"),
        Rule("allow", "b.org"),
        Rule("block", "b.org"),
    ]
    pages_df = make_df(
        spark, PAGES_SCHEMA, [("http://a.test/a/", None), ("http://b.org/", None)]
    )
    verdicts_df = classify_urls(pages_df, compute_host_reputation(pages_df), rules)
    assert rows(verdicts_df, "rule", "verdict") == [
        ("a.test/", "allow"),
        ("b.org", "block"),
    ]


def test_posterior_matches_reference_hierarchical_shrinkage(spark, monkeypatch):
    strength_by_parent = {"web": 30.0, "suffix": 8.0, "domain": 3.0}
    strengths = [2, *strength_by_parent.values()]
    rng = random.Random(4)
    monkeypatch.setattr(
        reputation, "prior_strength", lambda _, parent: strength_by_parent[parent]
    )
    pages = [
        (tuple(map(rng.choice, ("pq", "xyz", "abc"))), rng.choice([True, False, None]))
        for _ in range(150)
    ]

    def compute_effective_counts(node: tuple) -> tuple[float, float]:
        if len(node) == 3:
            labels = [
                is_bad for host, is_bad in pages if host == node and is_bad is not None
            ]
            return len(labels), sum(labels)
        children = {
            host[: len(node) + 1] for host, _ in pages if host[: len(node)] == node
        }
        strength = strengths[len(node) + 1]
        weighted_counts = [
            [
                count * (strength + 1) / (strength + child_counts[0])
                for count in child_counts
            ]
            for child_counts in map(compute_effective_counts, children)
        ]
        return tuple(map(sum, zip(*weighted_counts)))

    def compute_posterior(host: tuple) -> tuple[float, float]:
        mean, variance = 0.5, 0
        for depth, strength in enumerate(strengths):
            num_pages, num_bad = compute_effective_counts(host[:depth])
            mean = (strength * mean + num_bad) / (strength + num_pages)
            variance = (
                mean * (1 - mean) / (strength + num_pages + 1)
                + variance * (strength / (strength + num_pages)) ** 2
            )
        return mean, max(0, mean - 1.6448536 * variance**0.5)

    reputation_df = compute_host_reputation(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(f"http://{'.'.join(host[::-1])}/", is_bad) for host, is_bad in pages],
        )
    )
    expected = {
        ".".join(host[::-1]): pytest.approx(compute_posterior(host), abs=1e-6)
        for host, _ in pages
    }
    assert {
        row.host: (row.bad_rate, row.bad_rate_floor) for row in reputation_df.collect()
    } == expected


def test_url_job_blocks_host_with_bad_labelled_pages(spark, tmp_path):
    pages = [(n, f"https://site{n % 8}.example/{n}", None) for n in range(400)]
    labels = [(n, int(n % 16 > 0), int(n % 16 == 8 or n % 37 == 0)) for n in range(300)]
    make_df(spark, "page_id BIGINT, url STRING, html STRING", pages).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    make_df(spark, "doc_id BIGINT, quality INT, toxic INT", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    blocked_df = jobs.url_verdicts(spark, str(tmp_path)).filter(
        "verdict = 'block' AND rule IS NULL"
    )
    assert rows(blocked_df, "page_id") == [(n,) for n in range(0, 400, 8)]


def test_recovers_prior_strength_from_beta_binomial_counts(spark):
    rng = random.Random(3)
    rates = [
        (parent, rng.betavariate(20 * mean, 20 * (1 - mean)))
        for parent, mean in [(1, 0.1), (2, 0.6)] * 1500
    ]
    sizes = [rng.randint(1, 80) for _ in rates]
    counts = [
        (parent, size, rng.binomialvariate(size, rate))
        for (parent, rate), size in zip(rates, sizes)
    ]
    schema = "domain INT, pages DOUBLE, bad_pages DOUBLE"
    assert prior_strength(make_df(spark, schema, counts), "domain") == pytest.approx(
        20, rel=0.15
    )
    assert (
        prior_strength(make_df(spark, schema, [(1, 10, 3)] * 5), "domain")
        == STRONGEST_PRIOR
    )


def test_empty_input_returns_no_verdicts(spark):
    pages_df = make_df(spark, PAGES_SCHEMA, [])
    assert classify_urls(
        pages_df, compute_host_reputation(pages_df), jobs.URL_RULES
    ).isEmpty()


def test_url_job_returns_one_verdict_per_sample_page(spark, sample_dir, sample):
    actual = rows(
        jobs.url_verdicts(spark, sample_dir),
        "page_id",
        "verdict IN ('allow', 'block') AND bad_rate < 0.5",
    )
    assert actual == [(page["page_id"], True) for page in sample("pages")]
