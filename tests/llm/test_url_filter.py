"""Test URL rules, canonicalization, and the Bloom filter with its exact-match check."""

import re

import pytest

from tests.llm.corpus import to_multiset, with_conflicting_columns
from tests.support import frame
from tillhouse.llm.bloom import BlockedBloomFilter
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls
from tillhouse.llm.urls import canonical_url

URL_SCHEMA = "page_id bigint, url string"
RULES = [
    Rule(ALLOW, "org"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "com", "/de/"),
    Rule(ALLOW, "com", "/de/"),
]


def make_sequential_urls(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS page_id", "concat('http://a.net/', id) AS url"
    )


def test_longest_matching_rule_applies_before_blocklist(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/7?x=1#top",
            "www.example.org",
            "/es/7",
            "example.org/es/",
            BLOCK,
        ),
        ("https://example.org/es", "example.org", "/es", "org/", ALLOW),
        ("https://badexample.org/es/7", "badexample.org", "/es/7", "org/", ALLOW),
        ("http://listed.org/a", "listed.org", "/a", "org/", ALLOW),
        ("http://listed.org?b=/es/", "listed.org", "", None, BLOCK),
        ("http://shop.com/de/", "shop.com", "/de/", "com/de/", BLOCK),
        ("http://shop.com/DE/", "shop.com", "/DE/", None, ALLOW),
        ("http://shop.com:8080/de/", "shop.com:8080", "/de/", None, ALLOW),
        ("https://www.spam.net/x/?utm_source=feed", "www.spam.net", "/x/", None, BLOCK),
        ("a://É.net/to/b://c.org/", "É.net", "/to/b://c.org/", None, ALLOW),
        (
            "http://long.net/" + "x" * 100_000,
            "long.net",
            "/" + "x" * 100_000,
            None,
            ALLOW,
        ),
        ("example.org/es/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    rows = [*enumerate(cases), (8, cases[8]), (None, cases[8])]
    blocklist = [
        "http://listed.org/a",
        "http://listed.org?b=/es/",
        "http://spam.net/x",
        "http://spam.net/x",
        "",
        None,
    ]
    pages_df = with_conflicting_columns(
        frame(spark, URL_SCHEMA, [(n, case[0]) for n, case in rows])
    )
    evaluated_df = evaluate_urls(
        pages_df, frame(spark, "url string", zip(blocklist)), RULES
    )
    verdicts_df = evaluated_df.select(
        "page_id", "url", "host", "path", "rule", "verdict"
    )
    assert to_multiset(verdicts_df) == to_multiset((n, *case) for n, case in rows)


def test_equivalent_urls_share_a_canonical_url(spark):
    equivalent_urls = [
        "HTTPS://user@WWW.A.net.:443//p/index.html?b=2&utm_medium=x&a=1#f",
        "http://a.net/p/?a=1&b=2&",
    ]
    distinct_urls = [
        "http://a.net/P?a=1&b=2",
        "http://m.a.net/p?a=1&b=2",
        "http://a.net/p?a=1",
        "http://a.net:81/p?a=1&b=2",
    ]
    actual = [
        row[0]
        for row in frame(spark, "url string", zip(equivalent_urls + distinct_urls))
        .select(canonical_url("url"))
        .collect()
    ]
    assert actual[:2] == ["a.net/p?a=1&b=2"] * 2
    assert len(set(actual)) == 1 + len(distinct_urls)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    pages_df = make_sequential_urls(spark, 60_000)
    candidates_df = (
        BlockedBloomFilter.of(pages_df.where("page_id < 10000"), "url")
        .probe(pages_df, "url", "passes")
        .where("passes")
    )
    assert candidates_df.where("page_id < 10000").count() == 10_000
    assert candidates_df.where("page_id >= 10000").count() < 50_000 * 0.003


def test_exact_join_removes_false_positives_from_saturated_filter(spark, capsys):
    pages_df = make_sequential_urls(spark, 3000)
    blocklist_df = pages_df.where("page_id % 3 = 0")
    assert (
        BlockedBloomFilter.of(blocklist_df, "url", 1)
        .probe(pages_df, "url", "passes")
        .where("passes")
        .count()
        > 2500
    )
    evaluated_df = evaluate_urls(pages_df, blocklist_df, bits_per_url=1)
    assert to_multiset(evaluated_df.select("page_id", "verdict")) == to_multiset(
        (n, ALLOW if n % 3 else BLOCK) for n in range(3000)
    )
    evaluated_df.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", plan)


def test_handles_empty_inputs_and_rejects_invalid_verdict(spark):
    empty_df = frame(spark, URL_SCHEMA, [])
    pages_df = make_sequential_urls(spark, 2)
    assert evaluate_urls(empty_df, pages_df, RULES).count() == 0
    assert to_multiset(
        evaluate_urls(pages_df, empty_df).select("verdict")
    ) == to_multiset([(ALLOW,)] * 2)
    with pytest.raises(ValueError, match="deny"):
        evaluate_urls(empty_df, empty_df, [Rule("deny", "org")])
