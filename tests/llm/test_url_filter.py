"""Test URL filtering and block rule mining. All sites are synthetic test data."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.support import assert_other_columns_unchanged, with_conflicting_columns
from tests.support import collect_multiset, make_df
from windrow.llm.queries import SITE_RULES
from windrow.llm.url_filter import judge_urls, mine_block_rules
from windrow.sizing import BROADCAST_LIMIT_SETTING

EXAMPLES_SCHEMA = "url STRING, blocked BOOLEAN"


def make_labelled_urls(seed: int, size: int) -> list[tuple[str, bool]]:
    """Generate URLs labelled as blocked if they contain ``pills`` or both ``win`` and ``free``."""
    rng, examples = random.Random(seed), []
    for i in range(size):
        host = rng.choice(["win", "win", "news", "shop", "wiki", "pills"])
        path_segment = rng.choice(["free", "help", "blog"])
        url = f"https://{host}.test/{path_segment}/{i}{rng.choice(['', '?ref=feed'])}"
        examples.append(
            (url, host == "pills" or (host, path_segment) == ("win", "free"))
        )
    return examples


def tokens(url: str) -> list[str]:
    parts = zip(
        ["host", "path", "query"], re.search(r"://([^/]*)([^?]*)(.*)", url).groups()
    )
    return sorted(
        f"{name}:{word}" for name, part in parts for word in re.findall("[a-z]+", part)
    )


@pytest.fixture(scope="module")
def rules(spark):
    edge_cases = [
        (None, True),
        ("https://news.test/help/0", None),
        *make_labelled_urls(1, 3) * 50,
    ]
    examples_df = make_df(
        spark, make_labelled_urls(1, 400) + edge_cases, EXAMPLES_SCHEMA
    )
    return mine_block_rules(with_conflicting_columns(examples_df))


def test_mined_rules_match_brute_force(rules):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in make_labelled_urls(1, 400):
        itemsets = [
            itemset
            for size in range(1, 6)
            for itemset in combinations(tokens(url), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = {
        s: (n, n / total_counts[s])
        for s, n in blocked_counts.items()
        if n >= 5 and n / total_counts[s] >= 0.8
    }
    minimal_rules = {
        s: strong_rules[s]
        for s in strong_rules
        if not strong_rules.keys() & combinations(s, len(s) - 1)
    }
    assert set(minimal_rules) == {("host:pills",), ("host:win", "path:free")}
    assert {
        tuple(r.tokens): (r.support, r.confidence) for r in rules.collect()
    } == minimal_rules


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_classifies_unseen_urls_correctly(spark, rules, set_conf, broadcast_limit):
    set_conf(BROADCAST_LIMIT_SETTING, broadcast_limit)
    unseen_examples = (
        make_labelled_urls(2, 200) + [("http://WIN.test/x/Free", True)] * 100
    )
    result_df = judge_urls(make_df(spark, unseen_examples, EXAMPLES_SCHEMA), rules)
    assert collect_multiset(result_df, "url", result_df.verdict == "block") == Counter(
        unseen_examples
    )


def test_site_rules_take_precedence_and_edge_case_urls_are_classified(spark, rules):
    urls = [
        *[
            None,
            "",
            "example.com/en/",
            "://",
            "http://example.com",
            "http://example.com?/en/",
        ],
        *[
            "http://Example.COM/en/a",
            "http://a.www.example.com/en/",
            "http://myexample.com/en/",
        ],
        *["http://example.com/EN/", "http://example.com:80/en/", "http://net/es/#x"],
        *["http://a.org/?to=http://b.net/es/", "http://a.net/fr/\n", "x://É.net/fr/"],
        "http://a.org/" + "b/" * 50_000,
        *["http://pills.com/", "http://pills.org/", "http://pills.org/"],
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(url,) for url in urls], "url STRING")
    )
    result_df = judge_urls(pages_df, rules, SITE_RULES)
    expected = Counter()
    for url in urls:
        *parts, verdict = brute_force.match_site_rule(url, SITE_RULES)
        expected[
            url, *parts, verdict or ("block" if url == "http://pills.org/" else "allow")
        ] += 1
    assert (
        collect_multiset(result_df, "url", "host", "path", "rule", "verdict")
        == expected
    )
    assert_other_columns_unchanged(result_df, "host", "path", "rule", "verdict")


def test_mines_exact_rules_from_long_urls_with_shared_tokens(spark):
    shared_path = "/".join(a + b for a, b in combinations("abcdefgh", 2))
    examples = [
        (f"{url.split('?')[0]}/{shared_path}" if i % 4 else url, is_blocked)
        for i, (url, is_blocked) in enumerate(make_labelled_urls(3, 100))
    ]
    mined_rules = mine_block_rules(make_df(spark, examples, EXAMPLES_SCHEMA)).collect()
    assert {tuple(rule.tokens): rule.support for rule in mined_rules} == {
        ("host:pills",): sum("pills" in url for url, _ in examples),
        ("host:win", "path:free"): sum("win.test/free" in url for url, _ in examples),
    }
