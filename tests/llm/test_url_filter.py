import math
import random
import re
from collections import Counter, defaultdict

import pytest

from barwright.llm.url_filter import UrlRule, apply_rules, filter_urls
from tests.llm import corpora
from tests.llm.corpora import collect_by_id

RULES = [
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "spam.com"),
]
# Synthetic vocabularies for the paths of allowed and blocked pages.
GOOD = "news science history garden recipes".split()
BAD = "casino xxx jackpot pills bet777".split()


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")


def generate_urls(seed: int, domain: str, words: list[str], count: int) -> list[str]:
    rng = random.Random(seed)
    paths = ("-".join(rng.choices(words, k=5)) for _ in range(count))
    return [
        f"https://{rng.choice(words)}.{domain}/{path}/{n}"
        for n, path in enumerate(paths)
    ]


def steps(url: str) -> list[tuple[str, str]]:
    symbols = (
        "\x02" * 5 + re.sub(r"\d", "0", re.sub("[^!-~]", "\x01", url).lower()) + "\x03"
    )
    return [(symbols[n - 5 : n], symbols[n]) for n in range(5, len(symbols))]


def reference_witten_bell(urls: list[str]):
    """Fit a dictionary-based Witten-Bell model and return a mean per-character log-likelihood scorer."""
    counts_by_context = defaultdict(Counter)
    for context, symbol in (transition for url in urls for transition in steps(url)):
        for order in range(6):
            counts_by_context[context[5 - order :]][symbol] += 1

    def get_probability(context: str, symbol: str) -> float:
        backoff_prob = get_probability(context[1:], symbol) if context else 1 / 61
        counts = counts_by_context[context]
        interpolated_prob = (counts[symbol] + len(counts) * backoff_prob) / max(
            counts.total() + len(counts), 1
        )
        return interpolated_prob if counts.total() >= 3 else backoff_prob

    return lambda url: sum(
        math.log(get_probability(*transition)) for transition in steps(url)
    ) / len(steps(url))


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/x?y#z": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?u=http://a.com/": ("example.com", "", None, None),
        "http://spam.com#/x": ("spam.com", "", "spam.com", "block"),
        "http://É.com:80/a\nb": ("É.com:80", "/a\nb", None, None),
        "example.com/en/": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = apply_rules(pages(spark, cases), RULES).collect()
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases


def test_classifies_unmatched_urls_by_similarity_to_rule_matches(strained_spark):
    allowed = generate_urls(1, "site.com", GOOD, 300)
    blocked = generate_urls(2, "spam.com", BAD, 60)
    benign_urls = generate_urls(3, "other.org", GOOD, 30)
    spam_urls = generate_urls(4, "other.org", BAD, 30)
    edge_cases = [
        None,
        None,
        "",
        "no scheme ü\n",
        f"https://a.org/{'casino-' * 20_000}",
        *[spam_urls[0]] * 200,
    ]
    urls = [*allowed, *blocked, *benign_urls, *spam_urls, *edge_cases]
    pages_df = corpora.with_conflicting_columns(
        pages(strained_spark, urls), "verdict", "host"
    )
    classified = collect_by_id(filter_urls(pages_df, RULES), "page_id")
    verdicts = {row.url: row.verdict for row in classified.values()}
    assert len(classified) == len(urls) and set(verdicts.values()) == {"allow", "block"}
    assert {verdicts[url] for url in allowed + benign_urls} == {"allow"}
    assert {verdicts[url] for url in [*blocked, *spam_urls, edge_cases[4]]} == {"block"}
    assert corpora.preserves_conflicting_columns(classified.values())

    score_allowed = reference_witten_bell(allowed)
    score_blocked = reference_witten_bell(blocked)
    for url, log_ratio in {
        row.url or "": row.log_ratio for row in classified.values()
    }.items():
        assert log_ratio == pytest.approx(score_blocked(url) - score_allowed(url))


def test_allows_unmatched_urls_when_a_class_has_no_training_examples(spark):
    classified = filter_urls(
        pages(spark, ["http://spam.com/", "http://spam.org/"]), RULES
    )
    assert sorted((row.verdict, row.block_chance) for row in classified.collect()) == [
        ("allow", None),
        ("block", None),
    ]


def test_empty_input_returns_no_rows(spark):
    assert filter_urls(pages(spark, []), RULES).isEmpty()
