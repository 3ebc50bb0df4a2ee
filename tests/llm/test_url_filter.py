"""Tests for URL filtering and block rule mining. All URLs are synthetic."""

import random
import re
from itertools import combinations, product

from meterwatch.llm import queries
from meterwatch.llm.url_filter import RULE_SCHEMA, classify_urls, mine_block_rules

URL_CASES = {
    "https://WWW.Example.COM/en/a?x=/1#y": (
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
    ),
    "http://a.b.example.com/en/": ("a.b.example.com", "/en/", "example.com/en/"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/"),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
    "http://example.com": ("example.com", "", None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None),
    "x://É.NET/fr/?to=http://example.com/": ("É.net", "/fr/", "net/fr/"),
    "http://planet/es/": ("planet", "/es/", None),
    "http://a.net?/es/": ("a.net", "", None),
    "example.com/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def minimal_rules(urls, support: int, confidence: float) -> dict:
    rules = {}

    def visit(antecedent, matching_urls, remaining_tokens):
        blocked_count = sum(is_blocked for _, is_blocked in matching_urls)
        if blocked_count < support:
            return
        if antecedent and blocked_count / len(matching_urls) >= confidence:
            rules[antecedent] = blocked_count
        for i, token in enumerate(remaining_tokens, 1):
            visit(
                antecedent | {token},
                [url for url in matching_urls if token in url[0]],
                remaining_tokens[i:],
            )

    visit(
        frozenset(),
        list(urls),
        sorted({token for tokens, _ in urls for token in tokens}),
    )
    return {
        itemset: rules[itemset]
        for itemset in rules
        if not any(other < itemset for other in rules)
    }


def test_applies_longest_listed_rule_and_preserves_other_columns(table):
    rows = [(url, "mine", 7, 1) for url in [*URL_CASES, None]]
    pages = table(rows, "url string, pattern string, HOST int, `a.b` int")
    classified = classify_urls(
        pages, queries.LISTED_URL_RULES, table([], RULE_SCHEMA)
    ).collect()
    assert len(classified) == len(rows)
    for row in classified:
        assert (row.host, row.path, row.rule) == URL_CASES[row.url]
        assert (row.verdict == "block") == (row.rule in ("example.com/en/", "net/fr/"))
        assert (row.pattern, row["a.b"]) == ("mine", 1)


def test_mined_rules_match_brute_force_and_block_unseen_urls(table):
    rng = random.Random(1)
    words = "free prize news shop casino blog wiki mail".split()
    labelled = {}
    for _ in range(600):
        host, first, second = rng.choices(words, k=3)
        is_blocked = host == "casino" or (host == "free" and "prize" in (first, second))
        tokens = frozenset(
            {f"host:{host}", "host:org", f"path:{first}", f"path:{second}"}
        )
        labelled[f"http://{host}.org/{first}/{second}/{rng.randrange(99)}"] = (
            tokens,
            is_blocked,
        )
    expected = minimal_rules(labelled.values(), support=3, confidence=0.95)

    rows = [(url, is_blocked) for url, (_, is_blocked) in labelled.items()]
    edge_cases = [(None, False), ("http://wiki.org/", None), *rows[:1] * 300]
    rules = mine_block_rules(
        table(rows + edge_cases, "url string, blocked boolean"), min_urls=3
    )
    assert {
        frozenset(rule.antecedent): rule.support for rule in rules.collect()
    } == expected

    unseen = {
        "http://m.casino.org/x": ("block", "host:casino"),
        "http://free.org/a/b/PRIZE": ("block", "host:free path:prize"),
        "http://free.org/news": ("allow", None),
        "http://casino.com/": ("allow", "host:casino"),
    }
    classified = classify_urls(
        table(zip(unseen), "url string"), queries.LISTED_URL_RULES, rules
    )
    assert {
        row.url: (row.verdict, row.mined_rule) for row in classified.collect()
    } == unseen


def test_mines_host_rule_when_urls_differ_only_in_digits(table):
    other_urls = [
        f"http://{''.join(name)}.org/" for name in product("abcdefgh", repeat=4)
    ]
    rows = [(url, True) for url in other_urls]
    rows += [(f"http://wiki.org/{number}", False) for number in range(1904)]
    rows += [(f"http://jackpot.org/{number}", True) for number in range(3000)]
    rules = mine_block_rules(table(rows, "url string, blocked boolean"))
    assert [(rule.antecedent, rule.support) for rule in rules.collect()] == [
        (["host:jackpot"], 3000)
    ]
    unseen = table([("http://jackpot.org/98765",)], "url string")
    assert classify_urls(unseen, [], rules).first().verdict == "block"


def test_support_and_confidence_count_distinct_urls(table):
    rows = [(f"http://free.org/prize/{number}", number > 0) for number in range(40)]
    rows += [(f"http://free.org/news/{number}", False) for number in range(40)]
    rows += [(f"http://shop.org/prize/{number}", number < 30) for number in range(40)]
    rows += [("http://once.org/", True), ("http://free.org/prize/0", False)] * 500
    rules = mine_block_rules(table(rows, "url string, blocked boolean"), min_urls=30)
    assert rules.drop("filed_under").collect() == [
        (["host:free", "path:prize"], 39, 39 / 40)
    ]


def test_mines_rule_with_five_token_antecedent(table):
    words = ["claim", "free", "now", "prize", "win"]
    base_url = "http://x.org/" + "/".join("abcdefghijklmnopqrstuv")
    rows = [(f"{base_url}/{'/'.join(words)}/{number}", True) for number in range(3)]
    rows += [
        (f"{base_url}/{'/'.join(subset)}", False) for subset in combinations(words, 4)
    ]
    rules = mine_block_rules(table(rows, "url string, blocked boolean"))
    assert rules.drop("filed_under").collect() == [
        ([f"path:{word}" for word in words], 3, 1.0)
    ]

    unseen = {
        "http://y/win-free-prize/claim/now": "block",
        "http://y/win-free-prize/now": "allow",
    }
    classified = classify_urls(table(zip(unseen), "url string"), [], rules)
    assert {row.url: row.verdict for row in classified.collect()} == unseen


def test_long_urls_do_not_cause_combinatorial_explosion(table):
    path = "/".join(a + b for a in "abcdefghij" for b in "abcdefghij")
    rows = [(f"http://{host}.org/{path}", True) for host in "uvw"] + [
        ("http://x.org/", False)
    ]
    assert mine_block_rules(table(rows, "url string, blocked boolean")).count() == 100


def test_mines_rules_from_least_predictive_tokens_of_long_urls(table):
    rng = random.Random(5)
    paths = [rng.sample("abcdefghijklmnopqrstuv", 14) for _ in range(250)]
    labelled = {
        f"http://x/{'/'.join(path)}": (
            frozenset({"host:x", *(f"path:{word}" for word in path)}),
            {"a", "k", "v"} <= set(path) or rng.random() < 0.6,
        )
        for path in paths
    }
    expected = minimal_rules(labelled.values(), support=20, confidence=0.85)
    assert frozenset({"path:a", "path:k", "path:v"}) in minimal_rules(
        labelled.values(), 20, 1
    )

    labelled_df = table(
        [(url, is_blocked) for url, (_, is_blocked) in labelled.items()],
        "url string, blocked boolean",
    )
    rules = mine_block_rules(labelled_df, min_urls=20, min_confidence=0.85).collect()
    assert {frozenset(rule.antecedent): rule.support for rule in rules} == expected


def test_empty_input_returns_no_rows(table):
    empty_df = table([], "url string, blocked boolean")
    assert classify_urls(empty_df, [], mine_block_rules(empty_df)).collect() == []


def test_mined_rules_block_only_sample_hosts_with_blocked_words(spark, larger_dir):
    rows = queries.url_verdicts(spark, larger_dir).collect()
    assert len(rows) == spark.read.parquet(f"{larger_dir}/pages.parquet").count()
    blocked_hosts = [
        row.host for row in rows if row.rule is None and row.verdict == "block"
    ]
    assert blocked_hosts
    assert all(
        set(re.split(r"\W", host)) & set(queries.BLOCKED_HOST_WORDS)
        for host in blocked_hosts
    )
