"""Test URL filtering rules. All URLs are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import array, col, xxhash64

from gatewatch.llm import url_filter
from gatewatch.llm.recipe import URL_RULES
from gatewatch.llm.url_filter import apply_url_rules, rules_from_urls
from tests.llm.corpora import sorted_tuples, table

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    (
        "http://A.Example.COM/en/x?q=/1#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "x://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?u=http://a.net/es/", "example.com", "", None, "allow"),
    ("http://net/fr/a\nb", "net", "/fr/a\nb", "net/fr/", "block"),
    ("http://É.net/es/", "É.net", "/es/", "net/es/", "block"),
    ("http://a.net:80/es/", "a.net:80", "/es/", None, "allow"),
    ("file:///es/", "", "/es/", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (
        f"s://{'a.' * 9_999}net/es/{'é' * 99_999}",
        f"{'a.' * 9_999}net",
        f"/es/{'é' * 99_999}",
    )
    + ("net/es/", "block"),
]


def test_returns_expected_verdicts_with_duplicate_rows_and_null_ids(spark):
    rows = [*enumerate(CASES), (0, CASES[0]), (0, CASES[1]), *[(None, CASES[6])] * 2]
    pages = table(
        spark,
        [(page_id, case[0]) for page_id, case in rows],
        PAGES_SCHEMA,
        clashing=True,
    )
    result = apply_url_rules(pages, table(spark, URL_RULES, RULES_SCHEMA))
    assert result.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted_tuples(result.collect()) == sorted_tuples(
        (n, *case[1:]) for n, case in rows
    )


@pytest.mark.parametrize("bits_per_rule", [0.1, 16])
def test_large_blocklist_is_exact_regardless_of_bloom_filter_saturation(
    spark, bits_per_rule, nothing_broadcast
):
    urls = [f"https://site{n % 500}.test/{n}.html" for n in range(3_000)]
    rules = rules_from_urls(table(spark, list(enumerate(urls[::3])), PAGES_SCHEMA))
    skewed_rows = [(3 * n, urls[0]) for n in range(1_000, 1_500)]
    pages = table(spark, [*enumerate(urls), *skewed_rows], PAGES_SCHEMA)
    verdicts = apply_url_rules(pages, rules, bits_per_rule=bits_per_rule).collect()
    assert len(verdicts) == 3_500
    assert all((row.verdict == "block") == (row.page_id % 3 == 0) for row in verdicts)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(40_000).select("id", col("id").cast("string").alias("rule"))
    bloom = spark.sparkContext.broadcast(
        url_filter._build_bloom_filter(keys.filter("id < 8000"), 500)
    )
    probe_results = keys.select(
        url_filter._probe_bloom_filter(bloom, array(xxhash64("rule")))[0]
    ).collect()
    assert np.all(probe_results[:8_000]) and np.mean(probe_results[8_000:]) < 0.005


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = table(spark, [(1, "http://a.test/x"), (2, "http://b.test")], PAGES_SCHEMA)
    rules = [
        ("A.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("b.test", None, "allow"),
    ]
    rules += [(None, "/", "block"), ("a.test", "/x", None)]

    def get_verdicts(pages_df, rule_rows):
        result = apply_url_rules(
            pages_df, table(spark, rule_rows, RULES_SCHEMA), otherwise="review"
        )
        return [row.verdict for row in sorted(result.collect())]

    assert get_verdicts(pages, rules) == ["block", "allow"]
    assert get_verdicts(pages, []) == ["review", "review"]
    assert get_verdicts(table(spark, [], PAGES_SCHEMA), rules) == []
