import numpy as np
import pytest

from pitwall.llm.queries import URL_RULES
from pitwall.llm.url_filter import UrlRule, filter_urls, host_reputations
from pitwall.operators.small_tables import from_rows
from tests.llm.corpora import to_multiset

# All URLs are synthetic test data.
URL_PARSING_CASES = [
    ("http://Example.COM/en/A?x#y", "example.com", "/en/A", "example.com/en/", "block"),
    (
        "https://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.net:80/es/", "example.net:80", "/es/", None, "allow"),
    ("a/b://net/fr/\n://c.com/", "net", "/fr/\n://c.com/", "net/fr/", "block"),
    ("http://É.Internet/es/", "É.internet", "/es/", None, "allow"),
    (
        "http://tie.test/" + "x" * 100_000,
        "tie.test",
        "/" + "x" * 100_000,
        "tie.test/",
        "block",
    ),
    *((url, "", "", None, "allow") for url in (None, None, "", "example.net/es/")),
]


def pages(spark, urls):
    df = from_rows(spark, [(None, url) for url in urls], "page_id long, url string")
    return df.selectExpr("*", "1 AS site", "2 AS fitting", "3 AS page", "4 AS Host")


def make_labelled_pages(spark, **host_counts):
    """Build labelled pages from (good, bad) counts per host. Write dots in hosts as underscores."""
    rows = [
        (f"http://{host.replace('_', '.')}/", is_good)
        for host, (n_good, n_bad) in host_counts.items()
        for is_good in [True] * n_good + [False] * n_bad + [None]
    ]
    return from_rows(spark, rows, "url string, is_good boolean")


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        *URL_RULES,
        UrlRule("allow", "tie.test", "/"),
        UrlRule("block", "tie.test", "/"),
    ]
    result_df = filter_urls(
        pages(spark, [case[0] for case in URL_PARSING_CASES]),
        make_labelled_pages(spark),
        rules,
    )
    actual = to_multiset(
        result_df, "url", "host", "path", "rule", "verdict", "site", "fitting", "page"
    )
    assert actual == to_multiset((*case, 1, 2, 3) for case in URL_PARSING_CASES)


def test_host_reputation_uses_domain_and_suffix_priors(spark):
    host_counts = {f"{sub}_good{n}_example": (19, 1) for n in range(8) for sub in "ab"}
    host_counts |= {f"{sub}_spam_co_uk": (1, 30) for sub in "abc"}
    host_counts |= {f"a_fine{n}_co_uk": (60, 2) for n in range(6)}
    host_counts |= {f"a_bad{n}_invalid": (0, 20) for n in range(6)}
    host_counts |= {"unlucky_good0_example": (0, 1), "hacked_good1_example": (2, 40)}
    expected = {
        "a.good0.example": "allow",
        "unlucky.good0.example": "allow",
        "hacked.good1.example": "block",
        "user@hacked.good1.example.:8080": "block",
        "new.spam.co.uk": "block",
        "a.spam.co.uk": "allow",
        "new.co.uk": "allow",
        "new.invalid": "block",
        "never.seen": "allow",
    }
    result_df = filter_urls(
        pages(spark, [f"http://{host}/" for host in expected]),
        make_labelled_pages(spark, **host_counts),
        [UrlRule("allow", "a.spam.co.uk")],
    )
    assert dict(result_df.select("host", "verdict").collect()) == expected


def test_shrinkage_recovers_prior_and_upper_bound_is_calibrated(spark):
    rng = np.random.default_rng(4)
    true_rates = rng.beta(7, 3, 1500)
    samples = rng.random((len(true_rates), 12)) < true_rates[:, None]
    rows = [
        (f"h{n:04}.a.test", is_good)
        for n, labels in enumerate(samples.tolist())
        for is_good in labels
    ]
    fitted = host_reputations(from_rows(spark, rows, "host string, is_good boolean"))
    fitted = fitted.toArrow().sort_by("site").to_pandas()
    assert fitted.evidence[0] - 12 == pytest.approx(10, rel=0.2)
    assert (fitted.good_share - true_rates).std() < 0.8 * (
        samples.mean(axis=1) - true_rates
    ).std()
    assert 0.93 < (true_rates <= fitted.upper_bound).mean() < 0.97


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), make_labelled_pages(spark)).collect() == []
