"""Test source mixing targets, epoch caps and upsampling."""

from collections import Counter
from math import nan

import pytest

from walletscore.llm.mixing import apply_mix_plan, plan_mix, water_fill

DOCS_SCHEMA = "doc_id long, source string, text string"


@pytest.mark.parametrize(
    ("budget_share", "targets"),
    [(1, [30, 300, 780, 0]), (9, [30, 300, 3000, 0]), (0, [0] * 4)],
)
def test_water_fill_redistributes_excess_from_capped_sources(
    spark, budget_share, targets
):
    sources_df = spark.sql(
        "SELECT * FROM VALUES (10, 8d), (100, 1d), (1000, 1d), (0, 5d) AS t(source_size, weight)"
    )
    actual = water_fill(sources_df, budget_share, max_epochs=3).collect()
    assert [row.target for row in actual] == pytest.approx(targets)


def test_mix_approximates_source_targets_regardless_of_partitioning(spark, as_if_huge):
    rows = [(i, "hot" if i % 4 else None, "word " * (1 + i % 7)) for i in range(1200)]
    rows += [(doc_id, "rare", "word " * 10) for doc_id in (2000, 2000, None)]
    rows += [(2001, "rare", None), (2002, "unlisted", "word"), (2003, "broken", "word")]
    docs = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "*", "0 AS size", "0 AS key", "0 AS copies"
    )
    weight_rows = [
        ("hot", 1.0),
        (None, 1.0),
        (None, 0.5),
        ("rare", 1.0),
        ("broken", nan),
    ]
    weights_df = spark.createDataFrame(weight_rows, ["source", "weight"])
    plan_df = plan_mix(docs, weights_df)
    sampled_sizes = Counter()
    targets = {}
    copies = Counter()
    for row in plan_df.collect():
        sampled_sizes[row.document.source] += row.size * row.copies
        targets[row.document.source] = row.target
        copies[row.document] += row.copies
        assert abs(row.copies - row.target / row.source_size) < 1 and row.copies <= 3
    assert (
        sampled_sizes["rare"],
        sampled_sizes["unlisted"],
        sampled_sizes["broken"],
    ) == (90, 0, 0)
    assert targets[None] == pytest.approx(1.5 * targets["hot"])
    assert all(
        abs(sampled_sizes[source] - target) <= 3.5 for source, target in targets.items()
    )
    assert (
        Counter(apply_mix_plan(plan_mix(docs.repartition(3), weights_df)).collect())
        == +copies
    )
