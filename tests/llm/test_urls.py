"""Tests for URL filtering. All URLs and rules are synthetic."""

from __future__ import annotations

import random
import re
from fnmatch import fnmatchcase

import pytest

from starkeep.llm.queries import URL_RULES, url_verdicts
from starkeep.llm.sql import URL_VERDICTS
from starkeep.llm.urls import find_candidate_rules, index_rules, apply_url_rules
from starkeep.runtime.frames import create_local_df
from tests.llm.corpus import collect_sorted, documents, sort_rows, physical_plan
from tests.support import assert_matches_sql

PAGES = "page_id bigint, url string"
RULES = "rule string, verdict string"


def matches_rule(rule: str, host: str, path: str) -> bool:
    rule_host, slash, rule_path = rule.partition("/")
    host_matches = (
        not rule_host
        or fnmatchcase(host, rule_host.lower())
        or fnmatchcase(host, f"*.{rule_host.lower()}")
    )
    return host_matches and fnmatchcase(
        path, slash + (rule_path[:-1] if rule_path.endswith("$") else f"{rule_path}*")
    )


def collect_url_verdicts(spark, pages, rules, **options) -> list[tuple]:
    return collect_sorted(
        apply_url_rules(
            documents(spark, pages, PAGES),
            create_local_df(spark, rules, RULES),
            **options,
        ),
        "*",
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/en/" + "a/" * 50_000
    cases = {
        "https://WWW.Example.COM/en/x?q=1": (
            "www.example.com",
            "/en/x",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/#top": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "http://x.org/a.net/es/?u=http://b.net/fr/": (
            "x.org",
            "/a.net/es/",
            None,
            "allow",
        ),
        "x\n://Ä\n.NET/fr/\n": ("Ä\n.net", "/fr/\n", "net/fr/", "block"),
        "://net/es/": ("net", "/es/", "net/es/", "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(page_id, url) for url in cases for page_id in (1, 1, None)]
    assert collect_url_verdicts(spark, pages, URL_RULES) == sort_rows(
        (page_id, *cases[url]) for page_id, url in pages
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_wildcard_rules_match_brute_force(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    rng = random.Random(3)

    def join_random_parts(parts: list[str], separator: str, max_parts: int) -> str:
        return separator.join(rng.choices(parts, k=rng.randint(1, max_parts)))

    hosts = ["ad", "Ads", "x-ad", "io"]
    paths = ["", "a", "ab", "a.b", "(b+"]
    urls = [
        (
            join_random_parts(hosts, ".", 3),
            rng.choice(["", f"/{join_random_parts(paths, '/', 3)}"]),
        )
        for _ in range(400)
    ]
    rules = {("/a.b", "block"), ("*s*/*b$", "allow")}
    for _ in range(60):
        path = f"/{join_random_parts([*paths, '*', 'a*'], '/', 2)}{rng.choice(['', '', '$'])}"
        rules.add(
            (
                join_random_parts([*hosts, "*d", "a*"], ".", 3)
                + rng.choice(["", path]),
                rng.choice(["allow", "block"]),
            )
        )
    expected = []
    for page_id, (host, path) in enumerate(urls):
        matches = [rule for rule in rules if matches_rule(rule[0], host.lower(), path)]
        best_match = min(
            matches,
            key=lambda rule: (-len(rule[0]), rule[1] != "block", rule),
            default=(None, "review"),
        )
        expected.append((page_id, host.lower(), path, *best_match))
    pages = [
        (page_id, f"http://{host}{path}") for page_id, (host, path) in enumerate(urls)
    ]
    dirty_rules = [*rules, *rules, (None, "block"), ("", "block"), ("io", None)]
    assert collect_url_verdicts(
        spark, pages, dirty_rules, default="review"
    ) == sort_rows(expected)


def test_candidate_rules_are_looked_up_by_rare_tokens(spark):
    urls = spark.range(2000).selectExpr(
        "concat('www.site', id, '.com') AS host", "'/en/news' AS path"
    )
    rules = spark.range(0, 2000, 4).selectExpr(
        "concat('www.site', id, '.com/en/') AS rule", "'block' AS verdict"
    )
    assert find_candidate_rules(urls, rules).count() == 500


def test_rules_with_unseen_tokens_are_not_indexed(spark):
    frequencies = create_local_df(
        spark, [("", 9), ("com", 8), ("seen", 2)], "token string, urls bigint"
    )
    rules = create_local_df(
        spark,
        [(rule, "block") for rule in ("seen.com/", "unseen.com/", "un*.com/", "*x*")],
        RULES,
    )
    indexed = collect_sorted(index_rules(rules, frequencies), "rule", "token")
    assert indexed == [("*x*", ""), ("seen.com/", "seen"), ("un*.com/", "com")]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_empty_tables(spark, configure, broadcast_limit):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    assert collect_url_verdicts(spark, [], URL_RULES) == []
    assert collect_url_verdicts(spark, [(1, "http://a.com/")], []) == [
        (1, "a.com", "/", None, "allow")
    ]


def test_query_matches_reference_sql(spark, sample_location):
    result = url_verdicts(spark, sample_location)
    assert_matches_sql(result, URL_VERDICTS, sample_location)
    assert not re.search("Python|Cartesian|NestedLoop", physical_plan(result))
