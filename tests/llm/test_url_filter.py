"""Tests for sweep-based URL classification against brute-force rule matching."""

from collections import Counter
from random import Random

from walletscore.llm.url_filter import RULE_SCHEMA, classify_urls

PAGES_SCHEMA = "page_id long, url string"


def test_nested_rules_with_skewed_host_match_brute_force(spark):
    rng = Random(0)

    def generate_host_path() -> tuple[str, str]:
        labels = rng.choices(["a", "a-b", "ab", "b", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("x/", k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_path()) for _ in range(300)
    ]
    host_paths = [
        generate_host_path() if id % 3 else ("b.ab.a", generate_host_path()[1])
        for id in range(1500)
    ]
    expected = Counter([(None, "", "", None, "unknown")] * 2)
    for id, (host, path) in enumerate(host_paths):
        matching_rules = [
            (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
            for verdict, rule_host, rule_path in rules
            if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
        ]
        *_, verdict, rule = max(matching_rules, default=("unknown", None))
        expected[id, host, path, rule, verdict] += 1

    urls = [
        (id, f"http://{host}{path}?q=/") for id, (host, path) in enumerate(host_paths)
    ]
    pages_df = spark.createDataFrame([*urls, (None, None), (None, None)], PAGES_SCHEMA)
    invalid_rules = [
        ("block", None, "/"),
        (None, "a", "/"),
        ("maybe", "b", "/"),
        ("block", "", None),
    ]
    classified_df = classify_urls(
        pages_df.selectExpr("*", "1 AS host", "2 AS key", "3 AS verdict"),
        spark.createDataFrame(rules + invalid_rules, RULE_SCHEMA),
        default="unknown",
    )
    assert Counter(map(tuple, classified_df.collect())) == expected
    partition_sizes = Counter(
        classified_df.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 450


def test_handles_empty_pages_or_rules(spark):
    rules_df = spark.createDataFrame([("block", "ORG", None)], RULE_SCHEMA)
    pages_df = spark.createDataFrame([(1, "http://a.org")], PAGES_SCHEMA)
    assert classify_urls(pages_df.limit(0), rules_df).collect() == []
    assert classify_urls(pages_df, rules_df.limit(0)).first()[3:] == (None, "allow")
    assert classify_urls(pages_df, rules_df).first()[3:] == ("org", "block")
