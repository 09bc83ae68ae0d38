from __future__ import annotations

import random

import pytest

from ratehouse.llm import queries, urls
from ratehouse.sql_text import load_sql
from tests.llm.corpora import sort_rows, collect_sorted_tuples, with_clashing_columns
from tests.support import assert_same_rows, run_duckdb_query

RULE_SCHEMA = "host string, path string, verdict string"


def apply_url_rules(spark, rules, page_urls, **index_options):
    index = urls.build_rule_index(
        spark.createDataFrame(rules, RULE_SCHEMA), **index_options
    )
    pages_df = with_clashing_columns(
        spark.createDataFrame([(url,) for url in page_urls], "url string")
    )
    return urls.with_url_verdicts(pages_df, index)


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir),
        run_duckdb_query(sample_dir, load_sql("url_verdicts")),
    )


def test_parses_and_classifies_edge_case_urls(spark):
    long_host = "a." * 100_000 + "com"
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://example.org?x=/es/", "example.org", "", None, "allow"),
        (
            "HTTP://WWW.Example.ORG/es/1#a?b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://É.com/de/\nü?u=y://org/", "É.com", "/de/\nü", "com/de/", "block"),
        (f"://{long_host}/fr/", long_host, "/fr/", "com/fr/", "allow"),
    ]
    verdicts_df = apply_url_rules(
        spark, queries.URL_RULES, [row[0] for row in expected]
    )
    assert collect_sorted_tuples(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == sort_rows(expected)


def test_handles_tied_conflicting_and_incomplete_rules(spark):
    rules = [
        ("a.net", "/x", "allow"),
        ("net", "/xyz", "block"),
        ("B.net", None, "allow"),
        ("b.net", "", "block"),
        (None, "/", "block"),
        ("c.net", "/", None),
    ]
    verdicts_df = apply_url_rules(
        spark, rules, ["h://a.net/xyz", "h://b.net", "h://c.net/", "h:///"]
    )
    assert collect_sorted_tuples(verdicts_df, "url", "rule", "verdict") == [
        ("h:///", None, "allow"),
        ("h://a.net/xyz", "a.net/x", "allow"),
        ("h://b.net", "b.net", "block"),
        ("h://c.net/", None, "allow"),
    ]


@pytest.mark.parametrize("digest_bits", [64, 5])
def test_sharded_index_with_hash_collisions_matches_brute_force(spark, digest_bits):
    rng = random.Random(digest_bits)

    def sample_host_and_path():
        return ".".join(rng.choices("abcd", k=rng.randint(1, 4))), "/" + "".join(
            rng.choices("xy/", k=rng.randrange(5))
        )

    rules = {sample_host_and_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    expected = []
    for host, path in {sample_host_and_path() for _ in range(500)}:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                f"h://{host}{path}",
                longest_match and "".join(longest_match),
                rules.get(longest_match, "allow"),
            )
        )
    rule_rows = [(*rule, verdict) for rule, verdict in rules.items()]
    verdicts_df = apply_url_rules(
        spark,
        rule_rows,
        [row[0] for row in expected],
        shard_bytes=4_000,
        digest_bits=digest_bits,
    )
    assert collect_sorted_tuples(verdicts_df, "url", "rule", "verdict") == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_oversized_rule_index(spark):
    assert collect_sorted_tuples(
        apply_url_rules(spark, [], ["h://a.org/"]), "rule", "verdict"
    ) == [(None, "allow")]
    assert apply_url_rules(spark, queries.URL_RULES, []).count() == 0
    with pytest.raises(ValueError, match="on every executor"):
        apply_url_rules(spark, queries.URL_RULES, [], max_bytes=100)
