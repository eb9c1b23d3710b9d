"""Test URL rules and host reputation against known outcomes. All URLs are synthetic."""

import math

import numpy as np
import pytest

from feedpulse.llm.host_reputation import (
    filter_urls,
    fit_reputation,
    label_pages,
    url_verdicts,
)
from feedpulse.llm.tables import CORPUS_TABLES
from feedpulse.llm.url_rules import UrlRule, extract_domain_and_suffix, read_suffixes
from tests.llm.corpus import with_conflicting_columns
from tests.support import make_dataframe, collect_sorted_rows

OUTCOME_COLUMNS = {"url": "string", "is_bad": "boolean"}


def make_outcomes_df(spark, **counts_by_host: tuple[int, int]):
    rows = [
        (f"http://{host}/{n}", n < bad_count)
        for host, (bad_count, page_count) in counts_by_host.items()
        for n in range(page_count)
    ]
    return make_dataframe(spark, OUTCOME_COLUMNS, rows)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "http://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
        ),
        "http://awww.example.com/en/1#/": (
            "awww.example.com",
            "/en/1",
            "example.com/en/",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/"),
        "x://com/": ("com", "/", "com/"),
        "http://example.com?next=http://b.net/es/": ("example.com", "", None),
        "http://example.com:80/en/": ("example.com:80", "/en/", None),
        "http://É.net/fr/\nb": ("É.net", "/fr/\nb", "net/fr/"),
        "http://a.net/es": ("a.net", "/es", None),
        "/a?b=://c.net/es/" + "d" * 10**5: ("c.net", "/es/" + "d" * 10**5, "net/es/"),
        "://": ("", "", None),
        "example.com/en/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    pages_df = make_dataframe(
        spark, CORPUS_TABLES["pages"], [(n, url, None) for n, url in enumerate(cases)]
    )
    block_rules = ("example.com/en/", "net/es/", "net/fr/")
    assert [
        row[:5] for row in collect_sorted_rows(url_verdicts(spark, {"pages": pages_df}))
    ] == [
        (n, *parts, "block" if parts[2] in block_rules else "allow")
        for n, parts in enumerate(cases.values())
    ]


def test_extracts_domain_and_suffix(spark):
    cases = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("a.b.example.co.uk", "example.co.uk", "co.uk"),
        ("a.shop.co.id", "shop.co.id", "co.id"),
        ("b.someone.github.io", "someone.github.io", "github.io"),
        ("localhost", "localhost", "localhost"),
        ("me@www.example.org.:8080", "example.org", "org"),
    ]
    hosts_df = make_dataframe(spark, {"host": "string"}, [case[:1] for case in cases])
    assert (
        collect_sorted_rows(hosts_df.withColumns(extract_domain_and_suffix())) == cases
    )


def test_reads_suffix_rules_with_wildcards_and_exceptions_from_table(spark):
    lines = [
        "// a comment",
        "",
        None,
        "test",
        "*.any.test",
        "!own.any.test",
        "Pages.test more",
    ]
    suffixes = read_suffixes(make_dataframe(spark, {"value": "string"}, zip(lines)))
    cases = [
        ("a.b.c.any.test", "b.c.any.test", "c.any.test"),
        ("a.b.pages.test", "b.pages.test", "pages.test"),
        ("a.own.any.test", "own.any.test", "any.test"),
        ("a.plain.test", "plain.test", "test"),
    ]
    hosts_df = make_dataframe(spark, {"host": "string"}, [case[:1] for case in cases])
    assert (
        collect_sorted_rows(hosts_df.withColumns(extract_domain_and_suffix(suffixes)))
        == cases
    )


def test_hierarchical_posterior_and_lower_bound_match_reference(spark, caplog):
    def integrate_beta_tail(bound: float, a: float, b: float) -> float:
        """Integrate the beta density above `bound`, substituting to remove its pole at 1."""
        upper_limit = (1 - bound) ** b
        points = 1 - ((np.arange(10**6) + 0.5) / 10**6 * upper_limit) ** (1 / b)
        scale = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b))
        return scale * upper_limit / b * np.mean(points ** (a - 1))

    counts = {
        "a.x.one": (3, 3),
        "b.x.one": (1, 6),
        "c.y.one": (4, 5),
        "d.z.two": (2, 7),
    }
    outcomes_df = make_outcomes_df(spark, **counts)
    strengths = [strength for strength, _ in fit_reputation(outcomes_df)[1].values()]
    assert "prior is worth" in caplog.text
    urls = zip(
        f"http://{host}/" for host in [*counts, "e.x.one", "f.w.two", "g.v.three"]
    )
    scored_df = filter_urls(make_dataframe(spark, {"url": "string"}, urls), outcomes_df)
    for host, bad_share, bound in collect_sorted_rows(
        scored_df.select("host", "bad_share", "lower_bound")
    ):
        mean = (10 + 0.5) / (21 + 1)
        for suffix, strength in zip((host[4:], host[2:], host), strengths, strict=True):
            level_counts = [
                (0, 0),
                *(
                    host_counts
                    for name, host_counts in counts.items()
                    if name.endswith(suffix)
                ),
            ]
            bad_count, page_count = map(sum, zip(*level_counts, strict=True))
            mean = (bad_count + strength * mean) / (page_count + strength)
            weight = page_count + strength
        assert bad_share == pytest.approx(mean)
        tail_probability = integrate_beta_tail(
            bound, mean * weight, (1 - mean) * weight
        )
        assert tail_probability == pytest.approx(0.95, abs=1e-3)


def test_hosts_with_few_pages_fall_back_to_parent_reputation(
    spark, nothing_fits_a_broadcast
):
    counts = {f"h{n}.good{n % 9}.test": (1, 20) for n in range(180)}
    counts |= {f"h{n}.spam.test": (19, 20) for n in range(3)}
    counts |= {
        "unlucky.good0.test": (1, 1),
        "lucky.spam.test": (0, 1),
        "own.good1.test": (30, 30),
    }
    verdicts = {
        "unlucky.good0.test/": "allow",
        "lucky.spam.test/": "block",
        "own.good1.test/": "block",
        "unseen.spam.test/": "block",
        "unseen.spam.test/press/1": "allow",
        "unseen.unseen.test/": "allow",
        "unseen.invalid/": "allow",
        "tie.invalid/tied": "block",
    }
    urls = [(f"http://{url}",) for url in verdicts] * 30
    pages_df = with_conflicting_columns(
        make_dataframe(spark, {"url": "string"}, urls)
    ).selectExpr("*", "map(1, url) AS m")
    rules = [UrlRule("allow", "spam.test", "/press/")]
    # These two rules have equal length, to exercise tie-breaking.
    rules += [UrlRule("allow", "tie.invalid"), UrlRule("block", "invalid", "/tied")]
    verdicts_df = filter_urls(
        pages_df, with_conflicting_columns(make_outcomes_df(spark, **counts)), rules
    )
    assert collect_sorted_rows(
        verdicts_df.selectExpr("host || path", "verdict")
    ) == sorted([*verdicts.items()] * 30)


def test_fit_recovers_prior_and_shrinkage_reduces_error(spark):
    rng = np.random.default_rng(12)
    true_rates = rng.beta(3, 9, 500)
    page_counts = rng.integers(1, 30, 500)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"h{n:03}.example.test" for n in range(500)]
    counts = dict(
        zip(hosts, zip(bad_counts.tolist(), page_counts.tolist()), strict=True)
    )
    global_rate, levels = fit_reputation(make_outcomes_df(spark, **counts))
    strength, posterior_df = levels["host"]
    means = np.array([mean for _, mean, _ in collect_sorted_rows(posterior_df)])
    assert strength == pytest.approx(12, rel=0.25)
    assert means == pytest.approx(
        (bad_counts + strength * global_rate) / (page_counts + strength), abs=1e-3
    )
    assert np.mean((means - true_rates) ** 2) < 0.5 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )


def test_pages_are_labelled_by_their_visible_text(spark):
    text = "Ten plain words are just enough to make a page."
    pages = [
        (
            "a",
            f"<style>{'# ' * 30}</style><p>{text}</p><!-- | | | | --><SCRIPT>$ $ $ $",
        ),
        ("b", f"<p title='{text}'>Too short.</p>"),
        ("c", None),
        ("d", f"<p>{text}</p>" * 20_000),
    ]
    labelled_df = label_pages(
        make_dataframe(spark, {"url": "string", "html": "string"}, pages)
    )
    assert collect_sorted_rows(labelled_df) == [
        ("a", False),
        ("b", True),
        ("c", None),
        ("d", False),
    ]
