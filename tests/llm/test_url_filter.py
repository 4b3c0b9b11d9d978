import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import expr

from matchmill.llm.jobs import URL_RULES
from matchmill.llm.url_filter import UrlRule, filter_urls
from tests.llm.corpus import bag, generate_text, table

PAGES_SCHEMA = "page_id bigint, url string"
RULES = [UrlRule("allow", "good", "/"), UrlRule("block", "bad", "/")]


def test_longest_matching_rule_takes_precedence(spark):
    matched_cases = {
        "https://a.com/x?y#z": ("a.com", "/x", "com/", "allow"),
        "http://M.EXAMPLE.com/en/1": (
            "m.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x?y://net/es/://com/\n😀": ("net", "/es/://com/\n😀", "net/es/", "block"),
        "http://a.net/fr/"
        + "é" * 50_000: ("a.net", "/fr/" + "é" * 50_000, "net/fr/", "block"),
    }
    unmatched_cases = {
        "http://a.com?/": ("a.com", ""),
        "http://É.com:80/": ("É.com:80", "/"),
    }
    unmatched_cases |= dict.fromkeys(["a.com/", "", None], ("", ""))
    rows = [
        *enumerate([*matched_cases, *unmatched_cases]),
        (0, "https://a.com/x?y#z"),
        (None, None),
    ]
    result = filter_urls(
        table(spark, rows, PAGES_SCHEMA), URL_RULES, ("page_id", "url")
    ).collect()
    assert Counter((row.page_id, row.url) for row in result) == Counter(rows)
    for row in result:
        expected = matched_cases.get(row.url) or (
            *unmatched_cases[row.url],
            None,
            row.verdict,
        )
        assert (
            row.host,
            row.path,
            row.rule,
            row.verdict,
        ) == expected and row.verdict in ("allow", "block")


def characters(url):
    padded = f"\x02\x02{url}\x03"
    return [(padded[i - 2 : i], padded[i]) for i in range(2, len(padded))]


def log_likelihood(training_urls, url):
    counts_by_context = defaultdict(Counter)
    for context, char in (
        pair for training_url in training_urls for pair in characters(training_url)
    ):
        for start in range(3):
            counts_by_context[context[start:]][char] += 1
    total_log_prob = 0
    for context, char in characters(url):
        prob = 1 / 256
        for counts in filter(
            None, (counts_by_context[context[start:]] for start in (2, 1, 0))
        ):
            prob = (counts[char] + len(counts) * prob) / (counts.total() + len(counts))
        total_log_prob += math.log(prob)
    return total_log_prob / len(characters(url))


@pytest.mark.parametrize("max_broadcast_ngrams", [0, 10**6])
def test_classifies_unmatched_urls_by_smoothed_likelihood_ratio(
    spark, max_broadcast_ngrams
):
    rng = random.Random(1)
    url_specs = [("ka", "good"), ("zw", "bad")] * 100 + [
        ("ka", "other"),
        ("zw", "other"),
    ] * 15
    urls = [
        f"http://{generate_text(rng, 1, language)}.{tld}/{generate_text(rng, 5, language)}".replace(
            " ", "-"
        )
        for language, tld in url_specs
    ]
    classified_df = filter_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA),
        RULES,
        ("page_id", "url"),
        2,
        max_broadcast_ngrams,
    )
    result = sorted(
        classified_df.withColumn("fold", expr("pmod(xxhash64(url), 5)")).collect()
    )
    allowed_urls, blocked_urls = (
        [row.url for row in result if row.fold and row.rule == rule]
        for rule in ("good/", "bad/")
    )
    for row in result[200:]:
        assert row.score == pytest.approx(
            log_likelihood(allowed_urls, row.url)
            - log_likelihood(blocked_urls, row.url),
            abs=1e-5,
        )
        assert row.verdict == ("block" if row.page_id % 2 else "allow")


def test_allows_unmatched_urls_when_training_data_is_insufficient(spark):
    pages_df = table(
        spark, [(1, "http://a.bad/"), (2, "http://a.other/")], PAGES_SCHEMA
    )
    assert bag(filter_urls(pages_df, RULES), "page_id", "verdict", "score") == {
        (1, "block", 0): 1,
        (2, "allow", 0): 1,
    }
    assert filter_urls(table(spark, [], PAGES_SCHEMA), []).isEmpty()
