"""Tests for allow/block lists against known verdicts, and for mined rules against brute force."""

import random
from itertools import combinations

import pytest

from seriesforge.llm.url_filter import (
    ListedRule,
    MiningSettings,
    classify_urls,
    mine_block_rules,
)
from seriesforge.session import create_local_df
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
    make_words,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"
HOSTS = ("free", "cheap", "news", "shop")
PATHS = ("pills", "bets", "books", "maps")
URL_RULES = [
    ListedRule("allow", "org", "/"),
    ListedRule("block", "example.org", "/es/"),
    ListedRule("allow", "a.example.org", "/"),
    ListedRule("allow", "tie.net", "/"),
    ListedRule("block", "tie.net", "/"),
]


def make_synthetic_urls(count, seed):
    """Yield (url, blocked, tokens) tuples in which only two-token combinations are blocked."""
    rng = random.Random(seed)
    for i in range(count):
        host, path = rng.choice(HOSTS), rng.choice(PATHS)
        blocked = (host, path) in {("cheap", "pills"), ("free", "bets")}
        tokens = {f"host:{host}", "host:example", f"path:{path}"}
        yield f"https://{host.upper()}.example/{path}/{seed}{i}", blocked, tokens


@pytest.fixture(scope="module")
def no_rules(spark):
    labelled_urls = [("http://a.example", False), (None, True)]
    return mine_block_rules(create_local_df(spark, labelled_urls, LABELLED_URL_SCHEMA))


def test_applies_listed_rules_to_edge_case_urls(spark, no_rules):
    long_path = "/" + "x" * 200_000
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "http://WWW.Example.ORG/es/x?y#z": (
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.example.org/es/": (
            "a.example.org",
            "/es/",
            "example.org/es/",
            "block",
        ),
        "http://a.example.org/e": ("a.example.org", "/e", "a.example.org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
        "x://É.org/a\nb://c#/d": ("É.org", "/a\nb://c", "org/", "allow"),
        "http://tie.net/": ("tie.net", "/", "tie.net/", "block"),
        f"://org{long_path}": ("org", long_path, "org/", "allow"),
    }
    pages_df = with_conflicting_columns(
        create_local_df(spark, zip([*cases, *cases]), "url string")
    )
    rows = classify_urls(pages_df, URL_RULES, no_rules).collect()
    assert len(rows) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert_conflicting_columns_preserved(rows)
    assert classify_urls(pages_df.limit(0), [], no_rules).isEmpty()


@pytest.mark.usefixtures("as_if_huge")
def test_mined_rules_match_brute_force_and_classify_unseen_urls(spark):
    rng = random.Random(1)
    examples = [
        (url, blocked != (rng.random() < 0.03), t)
        for url, blocked, t in make_synthetic_urls(1_500, 1)
    ]
    blocked_count = sum(blocked for _, blocked, _ in examples)
    expected_rules = {}
    for size in (1, 2, 3):
        for tokens in combinations(
            sorted(set().union(*(t for *_, t in examples))), size
        ):
            matched_labels = [
                blocked
                for _, blocked, url_tokens in examples
                if url_tokens.issuperset(tokens)
            ]
            is_redundant = any(
                set(rule_tokens) < set(tokens) for rule_tokens in expected_rules
            )
            if (
                sum(matched_labels) >= max(3, 0.9 * len(matched_labels))
                and not is_redundant
            ):
                expected_rules[tokens] = (
                    sum(matched_labels) / blocked_count,
                    sum(matched_labels) / len(matched_labels),
                )

    rules_df = mine_block_rules(
        create_local_df(spark, [row[:2] for row in examples * 2], LABELLED_URL_SCHEMA)
    )
    assert {
        tuple(r.tokens): (r.support, r.confidence) for r in rules_df.collect()
    } == expected_rules
    assert set(expected_rules) == {
        ("host:cheap", "path:pills"),
        ("host:free", "path:bets"),
    }

    unseen_df = create_local_df(
        spark, [row[:2] for row in make_synthetic_urls(200, 2)], LABELLED_URL_SCHEMA
    )
    for row in classify_urls(
        unseen_df, [ListedRule("allow", "free.example", "/")], rules_df
    ).collect():
        assert (row.verdict == "block") == (row.blocked and row.host != "free.example")


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    long_path = "/".join(make_words(60, "path"))
    rows = [(f"http://farm.example/{long_path}/{i}", True) for i in range(20)]
    rows += [(f"http://fine.example/{i}", False) for i in range(20)]
    rules = mine_block_rules(
        create_local_df(spark, rows, LABELLED_URL_SCHEMA), MiningSettings(max_tokens=6)
    ).collect()
    assert [(len(rule.tokens), rule.confidence) for rule in rules] == [(1, 1.0)] * 61


def test_mines_combinations_of_low_confidence_tokens_in_long_urls(spark):
    # Synthetic URLs where 30 filler tokens are individually more predictive than the rule tokens.
    filler = "/".join(make_words(30, "filler"))
    paths = [(f"{filler}/{suffix}", True) for suffix in ("a/b", "c/d/e")]
    paths += [
        (f"{filler}/{suffix}", False) for suffix in ("a", "b", "c/d", "c/e", "d/e")
    ]
    paths += [(suffix, False) for suffix in "abcde" * 3]
    rows = [
        (f"http://site.example/{path}/{i}", blocked)
        for i, (path, blocked) in enumerate(paths * 4)
    ]
    labelled_df = create_local_df(spark, rows, LABELLED_URL_SCHEMA)
    rules_df = mine_block_rules(labelled_df)
    assert sorted((r.tokens, r.support, r.confidence) for r in rules_df.collect()) == [
        (["path:a", "path:b"], 0.5, 1.0),
        (["path:c", "path:d", "path:e"], 0.5, 1.0),
    ]
    classified_rows = classify_urls(labelled_df, [], rules_df).collect()
    assert all((row.verdict == "block") == row.blocked for row in classified_rows)
