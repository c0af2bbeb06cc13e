"""All URLs and pages are synthetic test data."""

import random

import pyarrow as pa
import pytest

from kerbwatch.llm.queries import URL_RULES
from kerbwatch.llm.url_filter import (
    ReputationSettings,
    host_reputation,
    classify_urls,
    label_junk_pages,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows

OUTCOME_SCHEMA = pa.schema({"url": pa.string(), "bad": pa.bool_()})
URL_FILTER_CASES = {
    "https://WWW.Example.com/en/a?x": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://m.example.com/en/#/fr/": (
        "m.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
    "x://net/es/\n?u=http://b.com/": ("net", "/es/\n", "net/es/", "block"),
    "http://ÉX.net?/fr/": ("Éx.net", "", None, "allow"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://"
    + "a." * 50_000
    + "net/fr/": ("a." * 50_000 + "net", "/fr/", "net/fr/", "block"),
}


def make_url_outcomes(host, bad_count, good_count):
    return [(f"http://{host}/", True)] * bad_count + [
        (f"http://{host}/", False)
    ] * good_count


def test_longest_rule_wins_and_unmatched_urls_are_allowed_without_outcomes(spark):
    pages_df = with_conflicting_columns(
        table(spark, OUTCOME_SCHEMA, [(url,) for url in URL_FILTER_CASES] * 2)
    )
    actual = classify_urls(
        pages_df, table(spark, OUTCOME_SCHEMA, []), URL_RULES
    ).collect()
    assert len(actual) == 2 * len(URL_FILTER_CASES)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == URL_FILTER_CASES
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)


def test_hosts_inherit_domain_reputation_and_blocking_requires_enough_samples(spark):
    history = [
        outcome
        for n in range(30)
        for outcome in make_url_outcomes(f"h{n}.site{n % 10}.org", 1, 19)
    ]
    history += [
        outcome
        for n in range(6)
        for outcome in make_url_outcomes(f"h{n}.farm.co.uk", 19, 1)
    ]
    history += (
        make_url_outcomes("unlucky.org", 1, 0)
        + make_url_outcomes("spam.pages.io", 40, 0)
        + make_url_outcomes("spam.com", 40, 0)
    )
    history += [
        outcome
        for n in range(4)
        for outcome in make_url_outcomes(f"shop{n}.co.uk", 2, 38)
    ]
    history += [
        outcome
        for n in range(4)
        for outcome in make_url_outcomes(f"blog{n}.pages.io", 1, 19)
    ]
    history += [(None, True)] * 50 + [("http://unlucky.org/", None)] * 50
    expected = {
        "http://new.farm.co.uk/": "block",
        "http://user@h1.farm.co.uk.:8080/": "block",
        "http://neighbour.co.uk/": "allow",
        "http://unlucky.org/": "allow",
        "http://h1.site1.org/": "allow",
        "http://spam.pages.io/": "block",
        "http://tenant.pages.io/": "allow",
        "http://spam.com": "block",
        "http://spam.com/allowed-by-rule": "allow",
        None: "allow",
    }
    pages_df = table(spark, OUTCOME_SCHEMA, zip(expected))
    outcomes_df = table(spark, OUTCOME_SCHEMA, history)
    classified_df = classify_urls(
        pages_df, outcomes_df, URL_RULES, ReputationSettings(suffixes=("pages.io",))
    )
    assert dict(rows(classified_df, "url", "verdict")) == expected


def test_posteriors_are_close_to_those_under_the_true_prior(spark):
    rng = random.Random(4)
    history = []
    expected_posteriors = {}
    true_rates = {}
    for n in range(800):
        host, rate, page_count = (
            f"h{n}.example.org",
            rng.betavariate(2, 8),
            rng.randint(1, 30),
        )
        bad_count = sum(rng.random() < rate for _ in range(page_count))
        history += make_url_outcomes(host, bad_count, page_count - bad_count)
        expected_posteriors[host], true_rates[host] = (2 + bad_count) / (
            10 + page_count
        ), rate
    actual = host_reputation(table(spark, OUTCOME_SCHEMA, history)).collect()
    assert {row.site: row.bad_rate for row in actual} == pytest.approx(
        expected_posteriors, abs=0.03
    )
    assert sum(
        row.bad_rate_bound > true_rates[row.site] for row in actual
    ) <= 0.05 * len(actual)


def test_pages_are_labelled_by_their_visible_text(spark):
    text = generate_text(random.Random(5), 50)
    expected = {
        f"<script>{'$$ ' * 99}</script><!-- {'# ' * 99} --><p>{text}</p>": False,
        "<p>" + text.replace(" ", " | "): True,
        "<p>" + "buy now " * 30: True,
        "<style>" * 20_000: None,
        None: None,
    }
    schema = pa.schema({"url": pa.string(), "html": pa.string()})
    assert (
        dict(rows(label_junk_pages(table(spark, schema, zip(expected, expected)))))
        == expected
    )


def test_empty_input_returns_no_verdicts(spark):
    empty_df = table(spark, OUTCOME_SCHEMA, [])
    assert classify_urls(empty_df, empty_df).isEmpty()
