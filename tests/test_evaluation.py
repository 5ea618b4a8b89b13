import random

import pytest

from tests import brute_force
from tests.building import (
    SIMPLE_TREE,
    at,
    collect_by_key,
    make_df,
    leaf,
    split,
    write_tables,
)
from tests.comparing import run_sql
from walletscore.jobs.governance import promote_if_better, record_evaluations
from walletscore.operators.evaluation import estimate_versions, exact_auc
from walletscore.plans.governance import approx_roc_auc
from walletscore.plans.governance_sql import RUN_METRICS_RECORD
from walletscore.sources.registry import Registry

SCORED_SCHEMA = "is_high_risk int, probability double"
NEW_YEAR = at("2025-01-01")


def test_auc_matches_hand_computed_values(spark):
    scored_df = make_df(spark, SCORED_SCHEMA, [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8)])
    assert exact_auc(scored_df).first() == (2, 2, 0.875)
    assert exact_auc(scored_df.filter("is_high_risk = 1")).first() == (2, 0, None)
    assert exact_auc(scored_df.filter("false")).first() == (0, 0, None)


def test_auc_distinguishes_nearly_equal_scores(spark):
    rng = random.Random(0)
    rows = [
        {
            "is_high_risk": rng.randrange(2),
            "probability": rng.choice([0, 0.5, 0.9]) + rng.randrange(9) * 1e-15,
        }
        for _ in range(500)
    ]
    assert exact_auc(
        make_df(spark, SCORED_SCHEMA, rows)
    ).first().roc_auc == pytest.approx(brute_force.compute_auc(rows))


def test_approx_auc_is_within_tolerance(spark, any_book):
    estimates = collect_by_key(approx_roc_auc(spark, any_book), "model_version")
    exact_metrics = run_sql(RUN_METRICS_RECORD, any_book).to_pylist()
    assert len(estimates) == len(exact_metrics)
    for row in exact_metrics:
        estimate = estimates[row["model_version"]]
        assert (
            estimate["positives"]
            == row["positives"]
            == row["n_rows"] - estimate["negatives"]
        )
        assert estimate["auc_estimate"] == pytest.approx(row["roc_auc"], abs=0.001)


def make_registry(spark, base_dir, trees, champion=None):
    """Create a registry with one single-tree model version per tree, numbered from 1."""
    versioned_trees = list(enumerate(trees, start=1))
    path = write_tables(
        base_dir / "seed",
        model_versions=[(version, NEW_YEAR, 1, 2, 1) for version, _ in versioned_trees],
        forest_trees=[(version, version, tree) for version, tree in versioned_trees],
        model_aliases=[(1, "champion", champion, NEW_YEAR)] if champion else [],
    )
    return Registry(spark, path).copy_to(str(base_dir / "registry"))


@pytest.fixture
def holdout(spark):
    return make_df(
        spark, "training_rows", [(1, 50, 0, 1, 1), (2, 500, 0, 9, 0), (3, 600, 0, 9, 0)]
    )


def test_approx_auc_falls_back_to_exact_when_scores_share_one_bin(
    spark, tmp_path, holdout
):
    low_margin_tree = split(
        "amount_mean", 100, leaf(699_999, 300_001), leaf(700_000, 300_000)
    )
    forests = make_registry(
        spark, tmp_path, [low_margin_tree, SIMPLE_TREE]
    ).load_forests()
    assert sorted(estimate_versions(holdout, forests).collect()) == [
        (1, 1, 2, 1.0),
        (2, 1, 2, 1.0),
    ]


@pytest.mark.parametrize(
    ("trees", "champion", "condition", "serving"),
    [
        ([leaf(1, 1), SIMPLE_TREE], 1, "true", 2),
        ([SIMPLE_TREE, leaf(1, 1)], 1, "true", 1),
        ([SIMPLE_TREE, SIMPLE_TREE], 1, "true", 1),
        ([leaf(1, 1), SIMPLE_TREE], 1, "is_high_risk = 0", 1),
        ([SIMPLE_TREE, leaf(1, 1)], None, "true", 2),
    ],
    ids=["better", "worse", "tie", "one class", "no champion"],
)
def test_promotes_challenger_only_if_better_or_no_champion(
    spark, tmp_path, holdout, trees, champion, condition, serving
):
    registry = make_registry(spark, tmp_path, trees, champion)
    result = promote_if_better(holdout.filter(condition), registry).first()
    assert (result.promote, result.serving_version) == (serving == 2, serving)
    assert len(registry.alias_history()) == bool(champion) + result.promote


def test_appends_evaluations_to_existing_runs(spark, tmp_path, holdout):
    registry = make_registry(spark, tmp_path, [leaf(1, 1), SIMPLE_TREE])
    for _ in range(2):
        latest_df = record_evaluations(holdout, registry)
    assert sorted(latest_df.select("model_version", "roc_auc").collect()) == [
        (1, 0.5),
        (2, 1),
    ]
    assert registry.table("runs").count() == 4
