import random

import numpy as np
import pytest

from tests.support import assert_same_rows, records, tuples
from trustlake.llm.urls import UrlFilter, UrlRule
from trustlake.operators.groups import create_literal_df

# All hosts are made up for the tests.
PAGES = "page_id long, url string"
OUTCOMES = "url string, bad boolean"


def beta_lower_bound(mean: float, concentration: float) -> float:
    """Return the 5th percentile of a beta distribution by numerical integration over a fine log-odds grid."""
    log_odds = np.linspace(-40, 40, 8_000_001)
    cumulative_mass = np.exp(
        concentration * (mean * log_odds - np.logaddexp(0, log_odds))
    ).cumsum()
    return 1 / (
        1 + np.exp(-log_odds[cumulative_mass.searchsorted(0.05 * cumulative_mass[-1])])
    )


def test_longest_matching_rule_applies_and_malformed_urls_have_no_host(spark):
    rules = [
        UrlRule("allow", "test"),
        UrlRule("block", "a.test", "/en/"),
        UrlRule("allow", "www.a.test", "/en/"),
    ]
    rules += [UrlRule("allow", "tie.test"), UrlRule("block", "tie.test")]
    expected = {
        "http://M.A.test/en/1?x=/y#z": ("m.a.test", "/en/1", "a.test/en/", "block"),
        "https://x.www.a.test/en/": ("x.www.a.test", "/en/", "www.a.test/en/", "allow"),
        "https://a.test/EN/": ("a.test", "/EN/", "test/", "allow"),
        "https://ba.test/en/?u=http://a.test/en/": (
            "ba.test",
            "/en/",
            "test/",
            "allow",
        ),
        "https://tie.test/"
        + "x" * 100_000: ("tie.test", "/" + "x" * 100_000, "tie.test/", "block"),
        "://É.test?/en/": ("É.test", "", None, "allow"),
        **dict.fromkeys(["a.test/en/", "", None], ("", "", None, "allow")),
    }
    pages_df = create_literal_df(
        spark,
        [(None, url, "h", 1) for url in expected] * 2,
        f"{PAGES}, host string, rule int",
    )
    result_df = UrlFilter(rules).judge(pages_df, create_literal_df(spark, [], OUTCOMES))
    assert_same_rows(
        tuples(result_df), [(None, *row, 0.5, 0.0) for row in expected.values()] * 2
    )


def test_handles_blocklist_with_100k_rules(cramped):
    rules = [UrlRule("block", f"site{n}.test") for n in range(0, 200_000, 2)]
    rules += [
        UrlRule("allow", "test"),
        *[UrlRule("allow", "site4.test", f"/ok{n}/") for n in range(500)],
    ]
    expected = {
        f"http://www.site{n}.test/": (f"site{n}.test/", "block")
        for n in range(0, 100, 2)
    }
    expected |= {f"http://site{n}.test/": ("test/", "allow") for n in range(1, 100, 2)}
    expected |= {
        f"http://site4.test/ok{n}/a": (f"site4.test/ok{n}/", "allow")
        for n in range(400, 500)
    }
    expected |= {
        f"http://{'a.' * 50_000}site4.test/ok500/": ("site4.test/", "block"),
        "http://site4/": (None, "allow"),
    }
    pages_df = create_literal_df(cramped, list(enumerate(expected)), PAGES)
    result_df = (
        UrlFilter(rules)
        .judge(pages_df, create_literal_df(cramped, [], OUTCOMES))
        .select("page_id", "rule", "verdict")
    )
    assert_same_rows(
        tuples(result_df),
        [(page_id, *decision) for page_id, decision in enumerate(expected.values())],
    )


def test_outcomes_are_pooled_by_domain_and_weighted_by_sample_size(cramped):
    rng = random.Random(16)
    host_counts = {
        f"h{host}.d{domain}.test": (40, rng.randint(0, 9))
        for host in range(5)
        for domain in range(8)
    }
    host_counts |= {
        f"h{host}.spam.co.uk": (30, rng.randint(24, 30)) for host in range(5)
    }
    host_counts |= {
        "www.shop.co.uk": (60, 2),
        "unlucky.d1.test": (2, 2),
        "rotten.d2.test": (300, 200),
    }
    outcomes = [
        (f"http://{host}/", page < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for page in range(num_pages)
    ]
    outcomes += [(None, True), ("http://h0.d0.test/", None)]
    blocked = ["rotten.d2.test", "h0.spam.co.uk", "user@new.spam.co.uk:8080"]
    allowed = [
        "h0.d0.test",
        "unlucky.d1.test",
        "new.shop.co.uk",
        "new.unknown.test",
        "192.0.2.1",
    ]
    pages_df = create_literal_df(
        cramped, [(1, f"http://{host}/") for host in blocked + allowed], PAGES
    )

    results = {
        row["host"]: row
        for row in records(
            UrlFilter().judge(pages_df, create_literal_df(cramped, outcomes, OUTCOMES))
        )
    }
    assert [
        host for host in blocked + allowed if results[host]["verdict"] == "block"
    ] == blocked
    assert results["rotten.d2.test"]["bad_share"] == pytest.approx(2 / 3, abs=0.03)
    assert results["unlucky.d1.test"]["bad_share"] < 0.5
    assert all(
        0 <= row["bad_share_low"] < row["bad_share"] < 1 for row in results.values()
    )


def test_unseen_subdomain_inherits_domain_reputation_under_any_public_suffix(spark):
    suffixes = [
        "com.sg",
        "co.il",
        "ac.jp",
        "github.io",
        "pvt.k12.ma.us",
        "any.ck",
        "公司.cn",
        "xn--55qx5d.cn",
        "test",
    ]
    domains = {
        f"{name}.{suffix}": name == "spam"
        for suffix in suffixes
        for name in ("spam", "shop")
    }
    # Exceptions to a wildcard rule are registrable domains, not public suffixes.
    domains |= {"city.kobe.jp": True, "www.ck": False}
    outcomes = [
        (f"http://h{n}.{domain}/", is_bad)
        for domain, is_bad in domains.items()
        for n in range(3)
    ] * 20
    pages_df = create_literal_df(
        spark, [(1, f"http://new.{domain}/") for domain in domains], PAGES
    )
    result_df = (
        UrlFilter()
        .judge(pages_df, create_literal_df(spark, outcomes, OUTCOMES))
        .select("host", "verdict")
    )
    assert dict(tuples(result_df)) == {
        f"new.{domain}": "block" if is_bad else "allow"
        for domain, is_bad in domains.items()
    }


def test_suffix_and_domain_extraction_handles_wildcard_and_exception_rules(spark):
    expected = [
        ("a.b.c.kobe.jp", "c.kobe.jp", "b.c.kobe.jp"),
        ("a.city.kobe.jp", "kobe.jp", "city.kobe.jp"),
        ("kobe.jp", "jp", "kobe.jp"),
        ("github.io", "github.io", "github.io"),
        ("user@a.b.com.sg.:80", "com.sg", "b.com.sg"),
        ("192.0.2.1:80", "", "192.0.2.1"),
        ("", "", ""),
    ]
    hosts_df = create_literal_df(spark, [row[:1] for row in expected], "host string")
    assert_same_rows(tuples(UrlFilter()._with_ancestors(hosts_df)), expected)


def test_posterior_matches_manual_calculation(spark):
    # Between-host variance cannot be estimated from one host, so each level has a prior strength of 10, and a parent
    # concentration of w gives a child prior concentration of 10w / (w + 11). The uniform prior's concentration of 2
    # becomes 1.5385, then 1.2270 for the domain and 1.0035 for the host.
    outcomes_df = create_literal_df(
        spark, [("http://a.one.test/", page < 27) for page in range(30)], OUTCOMES
    )
    pages_df = create_literal_df(
        spark, [(1, "http://a.one.test/"), (2, "http://b.one.test/")], PAGES
    )
    host_posterior = (27.5018 / 31.0035, 31.0035)
    sibling_posterior = (27.6135 / 31.2270, 312.270 / 42.2270)
    for row, (mean, concentration) in zip(
        records(UrlFilter().judge(pages_df, outcomes_df).orderBy("page_id")),
        (host_posterior, sibling_posterior),
    ):
        assert (row["bad_share"], row["bad_share_low"]) == pytest.approx(
            (mean, beta_lower_bound(mean, concentration)), abs=1e-5
        )


def test_handles_empty_input(spark):
    assert (
        tuples(
            UrlFilter().judge(
                create_literal_df(spark, [], PAGES),
                create_literal_df(spark, [], OUTCOMES),
            )
        )
        == []
    )
