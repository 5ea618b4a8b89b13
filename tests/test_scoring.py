import json
import random
from math import inf, nan

import pytest

from tests import brute_force
from tests.building import (
    SIMPLE_TREE,
    at,
    collect_by_key,
    make_df,
    leaf,
    collect_rows,
    split,
    read_rows,
    write_tables,
)
from tests.odd_book import generate_random_tree
from walletscore.jobs.score import score_accounts, score_requests
from walletscore.models import grids
from walletscore.models.forest import Forest, collect_nodes
from walletscore.operators import scoring
from walletscore.operators.explanations import denial_reasons
from walletscore.operators.scoring import CONTRIBUTION_COLUMNS, MAX_GRID_BYTES
from walletscore.plans import decisions
from walletscore.plans.book import AS_OF
from walletscore.sources.audit import read_audit
from walletscore.sources.registry import MissingModelError
from walletscore.sources.tables import NODES_TYPE, table_path
from walletscore.vocabulary import PREDICTORS, REQUEST_FIELDS

REQUEST_SCHEMA = "name string, " + ", ".join(
    f"{name} double" for name in REQUEST_FIELDS
)


def make_forest(spark, trees, predictors=None):
    schema = f"tree_no int, nodes {NODES_TYPE}, predictors array<string>"
    trees_df = make_df(
        spark,
        schema,
        [(tree_no, tree, predictors) for tree_no, tree in enumerate(trees)],
    )
    return Forest.from_nodes(collect_nodes(trees_df))


def test_decisions_match_hand_computed_values(spark):
    requests = [
        ("strict", 500, 1500, 0.7, 0.1),
        ("loose", 500, 1500, 0.7, 0.9),
        ("small", 10, 10, 0.1, 0.5),
    ]
    forest = make_forest(spark, [SIMPLE_TREE])
    responses_df = scoring.format_for_serving(
        scoring.with_explanation(make_df(spark, REQUEST_SCHEMA, requests), forest)
    )
    assert forest.base_value == pytest.approx(0.46)
    assert sorted(
        responses_df.select(
            "name", "probability", *CONTRIBUTION_COLUMNS, "outcome"
        ).collect()
    ) == [
        ("loose", 0.1, -0.2533, 0, -0.1067, "granted"),
        ("small", 0.8, 0.38, 0, -0.04, "denied"),
        ("strict", 0.1, -0.2533, 0, -0.1067, "denied"),
    ]
    assert dict(
        denial_reasons(responses_df, "name").select("name", "reason_text").collect()
    ) == {
        "small": "Denied because amount_mean raised the risk by 38.00 points.",
        "strict": "Denied at the chosen threshold; no factor raised the risk.",
    }


def test_threshold_is_applied_before_rounding(spark):
    scored_df = make_df(
        spark, "probability double, threshold double", [(0.49996, 0.5), (0.03125, 0)]
    )
    responses_df = scoring.format_for_serving(scored_df).select(
        "probability", "is_high_risk"
    )
    assert sorted(responses_df.collect()) == [(0.0312, 1), (0.5, 0)]


def test_unanimous_trees_score_exactly_one_and_unused_predictors_contribute_zero(spark):
    trees = [split("amount_mean", i, leaf(0, i + 0.1), leaf(3, 1)) for i in range(49)]
    request_df = make_df(spark, REQUEST_SCHEMA, [("lowest", -1, 0, 0, 1)])
    row = scoring.with_decision(
        scoring.with_explanation(request_df, make_forest(spark, trees))
    ).first()
    assert (row.probability, row.outcome) == (1, "denied")
    assert (row.contrib_avg_momentum, row.contrib_max_velocity) == (0, 0)


def generate_unique_split_tree(rng: random.Random, depth: int) -> list[dict]:
    """Generate a full binary tree with unique split thresholds, so its leaves need many grids."""
    if depth == 0:
        return leaf(rng.random(), rng.random())
    children = generate_unique_split_tree(rng, depth - 1), generate_unique_split_tree(
        rng, depth - 1
    )
    return split(rng.choice(PREDICTORS), rng.uniform(-9, 120), *children)


@pytest.mark.parametrize(
    "grid_bytes", [0, 2**30], ids=["tabulated in tasks", "broadcast"]
)
def test_explanations_match_brute_force(spark, configure, grid_bytes):
    configure(MAX_GRID_BYTES, grid_bytes)
    rng = random.Random(3)
    trees = [
        leaf(1, 1),
        generate_unique_split_tree(rng, 7),
        *(generate_random_tree(rng, 7) for _ in range(4)),
    ]
    values = [
        -1e308,
        -5,
        0,
        2,
        40.5,
        100,
        1e308,
        *(rng.uniform(-9, 120) for _ in range(9)),
    ]
    requests = [{name: rng.choice(values) for name in PREDICTORS} for _ in range(60)]
    forest = make_forest(spark, trees, PREDICTORS[::-1])
    assert len(list(grids.blocks(forest.leaves))) > 1
    for row in collect_rows(
        scoring.with_explanation(make_df(spark, REQUEST_SCHEMA, requests), forest)
    ):
        expected = brute_force.compute_shapley_values(trees, row)
        expected["probability"] = brute_force.probability(trees, row)
        expected["base_value"] = brute_force.probability(trees, row, known=())
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, abs=1e-12
        )


def test_grid_size_scales_linearly_with_leaf_count(spark):
    leaves = make_forest(
        spark,
        [generate_unique_split_tree(random.Random(seed), 10) for seed in range(3)],
    ).leaves
    total_cells = sum(map(grids.cell_count, grids.blocks(leaves)))
    assert (
        total_cells
        <= grids.CELLS_PER_LEAF * 3 * 2**10
        < grids.cell_count(leaves) / 1000
    )


def test_rows_with_null_or_non_finite_predictors_are_not_scored(spark):
    requests_df = make_df(
        spark, REQUEST_SCHEMA, [("odd", value, 1, 1, 0.5) for value in (None, nan, inf)]
    )
    scored_df = scoring.with_decision(
        scoring.with_explanation(requests_df, make_forest(spark, [SIMPLE_TREE]))
    )
    assert set(
        scored_df.select("probability", "outcome", *CONTRIBUTION_COLUMNS).collect()
    ) == {(None,) * 5}


def test_forest_rejects_split_on_unknown_predictor(spark):
    with pytest.raises(ValueError, match="outside"):
        make_forest(spark, [split("txn_count", 1, leaf(1, 0), leaf(0, 1))])


@pytest.mark.parametrize("which", ["small_book", "odd_book"])
def test_batch_scoring_matches_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    trees = brute_force.load_forest(data_dir, brute_force.champion_version(data_dir))
    accepted_requests = {
        request_id: row
        for request_id, row in brute_force.load_validated_requests(data_dir).items()
        if row["accepted"]
    }
    responses = collect_by_key(decisions.batch_scoring(spark, data_dir), "request_id")
    assert responses.keys() == accepted_requests.keys()
    for request_id, payload in accepted_requests.items():
        expected = brute_force.compute_shapley_values(trees, payload) | {
            "probability": brute_force.probability(trees, payload)
        }
        assert responses[request_id] == {
            "request_id": request_id,
            "threshold_used": payload["threshold"],
            "is_high_risk": expected["probability"] >= payload["threshold"],
            **{name: payload[name] for name in PREDICTORS},
            **{name: round(value, 4) for name, value in expected.items()},
        }


def test_scoring_job_writes_responses_audit_log_and_rejected_requests(
    spark, odd_book, tmp_path
):
    validated_requests = brute_force.load_validated_requests(odd_book).values()
    accepted_count = sum(row["accepted"] for row in validated_requests)
    requests_path = table_path(odd_book, "score_requests")
    audit_dir = tmp_path / "audit"
    score_requests(
        spark, requests_path, odd_book, str(tmp_path / "first"), str(audit_dir)
    )
    first_run_files = {file: file.read_text() for file in audit_dir.glob("*.csv")}
    score_requests(
        spark, requests_path, odd_book, str(tmp_path / "second"), str(audit_dir)
    )

    assert read_audit(spark, str(audit_dir)).count() == 2 * accepted_count
    header = "logged_at,amount_mean,max_velocity,avg_momentum,threshold,is_high_risk,probability\n"
    assert all(
        file.read_text() == text and text.startswith(header)
        for file, text in first_run_files.items()
    )
    response_files = (tmp_path / "first" / "responses").glob("*.json")
    responses = [
        json.loads(line)
        for file in response_files
        for line in file.read_text().splitlines()
    ]
    assert len(responses) == accepted_count
    assert all(tuple(response["explanation"]) == PREDICTORS for response in responses)
    assert {"is_high_risk", "probability", "threshold_used"} < responses[0].keys()
    rejected_df = spark.read.parquet(str(tmp_path / "first" / "rejected_requests"))
    assert {
        (row.request_id, row.body, row.errors) for row in rejected_df.collect()
    } == {
        (row["request_id"], row["body"], row["errors"])
        for row in validated_requests
        if not row["accepted"]
    }


def test_unscored_accounts_are_not_audited(spark, odd_book, tmp_path):
    log_path = table_path(odd_book, "txn_log")
    audit_dir = str(tmp_path / "audit")
    accounts = collect_by_key(
        score_accounts(
            spark, log_path, odd_book, str(tmp_path / "out"), audit_dir, AS_OF
        ),
        "account_id",
    )
    assert [
        account_id
        for account_id, row in accounts.items()
        if row["outcome"] == "unscored"
    ] == [90]
    audit_timestamps = [
        row["logged_at"] for row in collect_rows(read_audit(spark, audit_dir))
    ]
    assert audit_timestamps == [AS_OF] * (len(accounts) - 1)


def test_scoring_fails_before_writing_if_there_is_no_champion(
    spark, odd_book, tmp_path
):
    registry_dir = write_tables(
        tmp_path / "registry", model_aliases=[(1, "staging", 1, at("2025-01-01"))]
    )
    output_dir = tmp_path / "out"
    with pytest.raises(MissingModelError, match="champion"):
        score_requests(
            spark,
            table_path(odd_book, "score_requests"),
            registry_dir,
            str(output_dir),
            str(output_dir),
        )
    assert not output_dir.exists()


def test_shapley_importance_matches_brute_force_for_every_model_version(
    spark, odd_book
):
    rows = list(
        filter(brute_force.has_predictors, read_rows(odd_book, "training_rows"))
    )
    report = collect_rows(decisions.approx_shapley_importance(spark, odd_book))
    assert len(report) == 9
    for version in (1, 2, 5):
        trees = brute_force.load_forest(odd_book, version)
        shapley_values = [
            brute_force.compute_shapley_values(trees, row) for row in rows
        ]
        means = {
            name: sum(abs(contribs[f"contrib_{name}"]) for contribs in shapley_values)
            / len(rows)
            for name in PREDICTORS
        }
        version_rows = sorted(
            (r for r in report if r["model_version"] == version),
            key=lambda r: r["importance_rank"],
        )
        assert [row["feature"] for row in version_rows] == sorted(
            means, key=means.get, reverse=True
        )
        assert {
            row["feature"]: row["mean_abs_estimate"] for row in version_rows
        } == pytest.approx(means)
        assert {row["n_rows"] for row in version_rows} == {len(rows)}
