"""Training is stochastic, so these tests check exact round trips, invariants and holdout AUC."""

import random
from collections import Counter, defaultdict
from datetime import date
from math import ceil
from threading import Barrier

import numpy as np
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import (
    at,
    collect_by_key,
    make_df,
    to_money,
    collect_rows,
    read_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, run_sql
from walletscore.jobs import retrain
from walletscore.jobs.retrain import RetrainingJob
from walletscore.jobs.train import TrainingConfig, train
from walletscore.models import search_space
from walletscore.models.forest import Forest, ForestParams, nodes_to_arrow
from walletscore.operators import training
from walletscore.operators.features import FEATURES, feature_snapshots
from walletscore.operators.labeling import fit_labeler, training_table, with_labels
from walletscore.operators.scoring import (
    CONTRIBUTION_COLUMNS,
    with_probabilities,
    with_probability,
)
from walletscore.operators.splitting import CLASSES, class_sizes, with_split
from walletscore.operators.validation import cross_validate, fit_and_score
from walletscore.plans import decisions
from walletscore.plans import training as plans
from walletscore.plans.book import AS_OF, CUTOFFS, read_labelled, read_log
from walletscore.plans.book_sql import ACCOUNTS_WITH_FEATURES
from walletscore.plans.features_sql import ACCOUNT_FEATURES_BY_WIDTH
from walletscore.plans.ingest_sql import PARSED_LINES
from walletscore.sources.batches import BatchTable
from walletscore.sources.registry import TABLES, Registry
from walletscore.sources.storage import materialize
from walletscore.sources.tables import table_path
from walletscore.vocabulary import PREDICTORS

SMALL_FOREST_PARAMS = ForestParams(n_estimators=10, max_depth=6)
INVALID_ROWS_SQL = (
    "SELECT transaction_id FROM txn_log WHERE account_id IS NULL OR ts IS NULL"
)
HYPERPARAMETER_NAMES = ("n_estimators", "max_depth", "min_samples_leaf")


def fit(df, params=SMALL_FOREST_PARAMS, seed=1):
    return training.fit_forest(training.bundle_accounts(df), params, seed)


def group_rows(rows: list[dict], key: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def assert_reported_auc(rows: list[dict], column: str = "roc_auc") -> None:
    (reported_auc,) = {row[column] for row in rows}
    assert all(0 <= row["probability"] <= 1 for row in rows)
    assert reported_auc == pytest.approx(brute_force.compute_auc(rows))
    assert reported_auc >= 0.75


def assert_stratified(rows: list[dict]) -> None:
    holdout_counts = Counter(
        row["is_high_risk"] for row in rows if row["split"] == "test"
    )
    assert holdout_counts.total() == ceil(len(rows) / 5)
    for label, class_rows in group_rows(rows, "is_high_risk").items():
        assert (
            abs(
                holdout_counts[label]
                - holdout_counts.total() * len(class_rows) / len(rows)
            )
            <= 0.5
        )


def assert_valid_trials(trials: list[dict], count: int) -> None:
    assert sorted(trial["trial"] for trial in trials) == list(range(count))
    unique_params = {
        tuple(trial[name] for name in HYPERPARAMETER_NAMES) for trial in trials
    }
    assert len(unique_params) == count
    assert all(
        50 <= n_estimators <= 200
        and 3 <= max_depth <= 10
        and 1 <= min_samples_leaf <= 5
        for n_estimators, max_depth, min_samples_leaf in unique_params
    )
    best_trial = max(trials, key=lambda trial: (trial["roc_auc"], -trial["trial"]))
    assert [trial for trial in trials if trial["is_best"]] == [best_trial]
    assert best_trial["roc_auc"] >= 0.75


def test_stored_tree_scores_match_spark_ml(spark, odd_book):
    df = read_labelled(spark, odd_book)
    bundled = training.bundle_accounts(df)
    model = training.fit_subforest(bundled, ForestParams(), n_trees=20, seed=1)
    nodes = nodes_to_arrow(training.extract_subforest_nodes(bundled, model))
    scored_df = with_probabilities(df, {"ours": Forest.from_nodes(nodes)})
    binned_df = training.bin_predictors(scored_df, bundled.edges)
    comparison_df = model.transform(training.with_vectors(binned_df, PREDICTORS))
    score_pairs = np.array(
        comparison_df.select("ours", vector_to_array("probability")[1]).collect()
    )
    assert len(set(score_pairs[:, 0])) > 20
    np.testing.assert_allclose(score_pairs[:, 0], score_pairs[:, 1], atol=1e-12)


def test_bundling_bounds_row_count_and_preserves_total_weight(spark):
    df = spark.range(300_000).selectExpr(
        "id AS account_id",
        "double(id % 7) AS amount_mean",
        "double(id) AS avg_momentum",
        "1D AS max_velocity",
        "int(id % 10 = 0) AS is_high_risk",
    )
    bundled = training.bundle_accounts(df, bundling=training.BundlingParams(10, 5, 3))
    bundles_df = bundled.bundles
    assert bundles_df.count() <= 7 * (10 + 5) * 2 * 3
    assert bundled.edges["avg_momentum"][-1] > 0.99 * 300_000
    weights = dict(bundles_df.groupBy("is_high_risk").sum("weight").collect())
    assert weights == pytest.approx({0: 150_000, 1: 150_000})


def test_min_samples_leaf_counts_accounts_not_bundles(spark):
    df = spark.range(40_000).selectExpr(
        "id AS account_id",
        *(f"double(id % 20) AS {name}" for name in PREDICTORS),
        "int(pmod(hash(id), 25) < id % 20) AS is_high_risk",
    )
    bundled = training.bundle_accounts(df)
    assert bundled.bundles.count() <= 320
    nodes = training.fit_forest(
        bundled, ForestParams(6, 10, min_samples_leaf=5000)
    ).nodes
    leaf_sizes = bundled.rows_in(nodes.filter(nodes["feature"].is_null()))
    assert leaf_sizes.min() >= 5000 and len(leaf_sizes) >= 3 * 6
    assert leaf_sizes.sum() == pytest.approx(6 * 40_000, rel=0.1)


def test_forest_depends_on_seed_not_partitioning(spark, odd_book):
    df = read_labelled(spark, odd_book)
    forest = fit(df).forest
    assert forest.scores_like(fit(df.repartition(5)).forest)
    assert not forest.scores_like(fit(df, seed=2).forest)


@pytest.mark.parametrize(
    "labels", [[0, 1], [0] * 30, [1] * 30], ids=["two rows", "all low", "all high"]
)
def test_degenerate_datasets_produce_valid_trees(spark, labels):
    df = make_df(
        spark, "training_rows", [(i, i, 1, 1, label) for i, label in enumerate(labels)]
    )
    scores = {row.probability for row in with_probability(df, fit(df).forest).collect()}
    assert all(min(labels) <= score <= max(labels) for score in scores)


def test_holdout_rows_do_not_leak_into_training(spark):
    rng = random.Random(0)
    feature_rows = [
        (i, rng.random(), rng.random(), rng.randrange(9)) for i in range(600)
    ]
    df = make_df(
        spark,
        "training_rows",
        [(*row, int(row[1] + row[2] > 1.2)) for row in feature_rows],
    )
    split_df = materialize(with_split(df))
    flipped_df = split_df.withColumn(
        "is_high_risk", F.expr("if(split = 'test', 1 - is_high_risk, is_high_risk)")
    )
    baseline, flipped = (
        collect_by_key(fit_and_score(input_df, SMALL_FOREST_PARAMS), "account_id")
        for input_df in (split_df, flipped_df)
    )
    assert all(
        row["probability"] == flipped[account_id]["probability"]
        for account_id, row in baseline.items()
    )
    assert baseline[0]["roc_auc"] == pytest.approx(1 - flipped[0]["roc_auc"])
    assert baseline[0]["roc_auc"] > 0.95


def test_bayesian_search_converges_toward_best_params():
    def objective(params):
        penalty = (params.max_depth - 6) ** 2 + (params.min_samples_leaf - 4) ** 2
        return params.n_estimators / 50 - penalty

    results = {
        params: objective(params)
        for params in search_space.sample_random_params(4, seed=1)
    }
    for _ in range(6):
        results |= {
            params: objective(params)
            for params in search_space.suggest_params(results, 3)
        }
    assert len(results) == 22
    assert max(results.values()) >= 3


def test_forest_fit(spark, book):
    rows = collect_rows(plans.forest_fit(spark, book))
    assert len(rows) == read_labelled(spark, book).count()
    assert_stratified(rows)
    assert_reported_auc(group_rows(rows, "split")["test"])


def test_saved_trees_match_registry_format(spark, book):
    saved = collect_by_key(plans.model_save(spark, book), "tree_no")
    assert sorted(saved) == list(range(100))
    assert {row["model_version"] for row in saved.values()} == {
        Registry(spark, book).newest_version() + 1
    }
    trees = [row["nodes"] for row in saved.values()]
    assert len(set(map(repr, trees))) == 100
    for tree in trees:
        split_nodes = [node for node in tree if node["feature"] is not None]
        children = [
            node[side] for node in split_nodes for side in ("left_child", "right_child")
        ]
        assert sorted(children) == list(range(1, len(tree)))
        for node in tree:
            assert sum(value is None for value in node.values()) in (0, 4)
            assert min(node["weight_0"], node["weight_1"]) >= 0
            assert node["weight_0"] + node["weight_1"] > 0
        for node in split_nodes:
            left, right = tree[node["left_child"]], tree[node["right_child"]]
            assert all(node[w] == left[w] + right[w] for w in ("weight_0", "weight_1"))
    low_risk_weight, high_risk_weight = np.sum(
        [(tree[0]["weight_0"], tree[0]["weight_1"]) for tree in trees], axis=0
    )
    assert high_risk_weight / (low_risk_weight + high_risk_weight) == pytest.approx(
        0.5, abs=0.05
    )
    rows = filter(brute_force.has_predictors, read_rows(book, "training_rows"))
    scored = (
        row | {"probability": brute_force.probability(trees, row)} for row in rows
    )
    assert brute_force.compute_auc(scored) >= 0.8


def test_new_forest_is_served_by_alias(spark, book):
    new_decisions = collect_by_key(
        plans.train_register_serve(spark, book), "applicant_id"
    )
    previous_decisions = collect_by_key(
        decisions.applicant_decisions(spark, book).filter("outcome != 'invalid'"),
        "applicant_id",
    )
    assert new_decisions.keys() == previous_decisions.keys()
    assert {row["model_version"] for row in new_decisions.values()} == {
        Registry(spark, book).newest_version() + 1
    }
    for row in new_decisions.values():
        total = row["base_value"] + sum(row[name] for name in CONTRIBUTION_COLUMNS)
        assert total == pytest.approx(row["probability"], abs=1e-9)
        assert row["is_high_risk"] == (row["probability"] >= row["threshold_used"])
    score_pairs = [
        (row["probability"], previous_decisions[applicant_id]["probability"])
        for applicant_id, row in new_decisions.items()
    ]
    assert np.corrcoef(np.transpose(score_pairs))[0, 1] >= 0.8


def test_random_search_reports_predictions_per_trial(spark, book, written):
    trials = group_rows(collect_rows(plans.hyperparameter_search(spark, book)), "trial")
    assert_valid_trials([rows[0] for rows in trials.values()], 5)
    assert_valid_trials(collect_rows(written("trials-*")), 5)
    splits = [
        {row["account_id"]: row["split"] for row in rows} for rows in trials.values()
    ]
    assert splits == [splits[0]] * 5
    for rows in trials.values():
        assert_stratified(rows)
        assert_reported_auc(group_rows(rows, "split")["test"])
        assert {row["probability"] for row in group_rows(rows, "split")["train"]} == {
            None
        }


def test_bayesian_search_uses_previous_trials(spark, small_book):
    trials = collect_rows(plans.bayesian_tuning(spark, small_book))
    assert_valid_trials(trials, 16)
    assert all(
        (4 <= row["chosen_after"] <= row["trial"]) == (row["trial"] >= 4)
        for row in trials
    )


def test_cross_validation_scores_every_account_once(spark, book):
    rows = list(
        collect_by_key(plans.cross_validated_auc(spark, book), "account_id").values()
    )
    assert len(rows) == read_labelled(spark, book).count()
    folds = group_rows(rows, "fold")
    assert sorted(folds) == list(range(5))
    for fold_rows in folds.values():
        assert_reported_auc(fold_rows, "fold_auc")


def test_validation_fold_does_not_leak_into_training(spark):
    rng = random.Random(0)
    noise_rows = [
        (i, rng.random(), rng.random(), rng.random(), rng.randrange(2))
        for i in range(600)
    ]
    scored_df = cross_validate(
        make_df(spark, "training_rows", noise_rows), ForestParams(15, 12), n_folds=2
    )
    assert max(row.fold_auc for row in scored_df.collect()) < 0.65


def test_out_of_time_backtest_ranks_current_accounts(spark, book):
    rows = list(
        collect_by_key(plans.out_of_time_backtest(spark, book), "account_id").values()
    )
    assert_reported_auc(rows)
    log_rows = read_rows(book, "txn_log")
    valid_txns = [
        row
        for row in log_rows
        if None not in (row["account_id"], row["ts"], row["amount"])
    ]
    for month, accounts in [
        (7, rows),
        (4, [row for row in rows if row["earlier_label"] is not None]),
    ]:
        expected_ids = {
            row["account_id"]
            for row in valid_txns
            if row["ts"].date() < date(2025, month, 1)
        }
        assert {row["account_id"] for row in accounts} == expected_ids


def test_production_training_includes_log_and_deliveries(spark, book, written):
    result = plans.production_training(spark, book).toArrow()
    combined_sql = f"""
        WITH {PARSED_LINES},
        txn_log AS (FROM main.txn_log UNION ALL BY NAME FROM parsed WHERE reason IS NULL),
        {ACCOUNTS_WITH_FEATURES} SELECT * FROM accounts"""
    assert_same_rows(
        result.select(["account_id", *FEATURES]), run_sql(combined_sql, book)
    )
    quarantined_sql = f"""
        WITH {PARSED_LINES} {INVALID_ROWS_SQL} UNION ALL
        SELECT transaction_id FROM parsed WHERE reason IS NULL AND account_id IS NULL"""
    quarantined_df = written("training-*/set_aside").select("transaction_id")
    assert_same_rows(quarantined_df.toArrow(), run_sql(quarantined_sql, book))
    rows_by_split = group_rows(result.to_pylist(), "split")
    assert {
        (row["amount_mean"], row["probability"]) for row in rows_by_split["unused"]
    } == {(None, None)}
    assert_stratified(rows_by_split["train"] + rows_by_split["test"])
    assert_reported_auc(rows_by_split["test"])


def test_training_rejects_single_account_high_risk_class(spark, tmp_path):
    rows = [
        (account_id, "2025-06-30")
        for account_id in range(8)
        for _ in range(20 + account_id % 2 * 20)
    ]
    log_rows = [
        {
            "transaction_id": txn_id,
            "account_id": account_id,
            "ts": at(day),
            "amount": to_money(5),
        }
        for txn_id, (account_id, day) in enumerate([*rows, (99, "2024-01-01")])
    ]
    log_path = table_path(write_tables(tmp_path, txn_log=log_rows), "txn_log")
    with pytest.raises(ValueError, match="class 1 has only one row"):
        train(spark, log_path, str(tmp_path / "registry"), str(tmp_path / "out"), AS_OF)
    assert not (tmp_path / "registry").exists()


def test_tuning_promotes_next_version(spark, book, written):
    trials = collect_rows(plans.tune_and_promote(spark, book))
    quarantined_df = written("tuning-*/set_aside").select("transaction_id")
    assert_same_rows(quarantined_df.toArrow(), run_sql(INVALID_ROWS_SQL, book))
    assert collect_by_key(
        written("tuning-*/contribution_summary"), "feature"
    ).keys() == set(PREDICTORS)
    assert_valid_trials(trials, 5)
    accounts_sql = (
        f"WITH {ACCOUNTS_WITH_FEATURES} FROM accounts WHERE amount_mean IS NOT NULL"
    )
    valid_count = run_sql(accounts_sql, book).num_rows
    expected = (
        valid_count - ceil(valid_count / 5),
        ceil(valid_count / 5),
        Registry(spark, book).newest_version() + 1,
    )
    for row in trials:
        assert (
            row["train_rows"],
            row["test_rows"],
            row["champion_version"],
        ) == expected


def get_min_class_size(log_df, cutoff: date) -> int:
    accounts_df = materialize(feature_snapshots(log_df, [cutoff]))
    sizes = class_sizes(
        training_table(with_labels(accounts_df, fit_labeler(accounts_df)))
    )
    return min(sizes.get(label, 0) for label in CLASSES)


def test_retraining_promotes_only_on_higher_auc(spark, small_book, written):
    months = sorted(plans.gated_retraining(spark, small_book).collect())
    assert tuple(month.cutoff for month in months) == CUTOFFS and len(months) == 12
    # At the first monthly cutoff, one class has a single account, so the dataset cannot be split.
    assert get_min_class_size(read_log(spark, small_book), CUTOFFS[0]) < 2
    trained_months = months[1:]
    runs_df = written("registry-*/runs.parquet").select(
        "model_version", "labeler_id", "roc_auc"
    )
    assert sorted(runs_df.collect()) == [
        (month.challenger_version, month.labeler_id, month.challenger_auc)
        for month in trained_months
    ]
    serving_version = brute_force.champion_version(small_book)
    latest_version = Registry(spark, small_book).newest_version()
    for challenger_version, month in enumerate(
        trained_months, start=latest_version + 1
    ):
        assert (month.champion_version, month.challenger_version) == (
            serving_version,
            challenger_version,
        )
        assert month.promote == (month.challenger_auc > month.champion_auc)
        serving_version = challenger_version if month.promote else serving_version
        assert month.serving_version == serving_version


def test_retraining_resumed_after_each_write_matches_uninterrupted_run(
    spark, small_book, tmp_path, monkeypatch
):
    log_df = read_log(spark, small_book)
    cutoffs = [date(2020, 1, 1), *CUTOFFS[-2:]]

    def run_retraining(name: str) -> list:
        registry = Registry(spark, str(tmp_path / name / "registry"))
        job = RetrainingJob(
            spark, registry.path, str(tmp_path / name / "state"), ForestParams(3, 3)
        )
        history = sorted(job.run(log_df, cutoffs).collect())
        tables = (registry.table(table) for table in TABLES)
        nondeterministic_columns = (
            "run_id",
            "created_at",
            "set_at",
            "fitted_at",
            "recorded_at",
        )
        return [
            history,
            *(
                sorted(table.drop(*nondeterministic_columns).collect())
                for table in tables
            ),
        ]

    def inject_crash_after(write_fn):
        def write_and_crash(*args):
            write_fn(*args)
            raise ConnectionError

        return write_and_crash

    baseline = run_retraining("unbroken")
    for cls, method_name in [
        *[(Registry, "_append"), (Registry, "register"), (BatchTable, "write")],
        *[
            (Registry, "save_labeler"),
            (Registry, "record_run"),
            (Registry, "set_alias"),
        ],
    ]:
        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(
                cls, method_name, inject_crash_after(getattr(cls, method_name))
            )
            run_retraining("broken")
    assert run_retraining("broken") == baseline

    (empty_month, june, _), versions, _, _, labelers, runs = baseline
    assert (empty_month.accounts, empty_month.challenger_version) == (0, None)
    assert (june.champion_version, june.promote, june.serving_version) == (
        None,
        True,
        1,
    )
    assert len(versions) == len(labelers) == len(runs) == 2


def test_concurrent_monthly_retraining_matches_sequential_run(
    spark, small_book, tmp_path, monkeypatch, configure
):
    def run_retraining(name: str) -> list:
        folder = tmp_path / name
        job = RetrainingJob(
            spark, f"{folder}/registry", f"{folder}/state", ForestParams(3, 3)
        )
        return sorted(job.run(read_log(spark, small_book), CUTOFFS[-2:]).collect())

    barrier = Barrier(2, timeout=90)

    def fit_after_barrier(*args):
        barrier.wait()
        return training.fit_forest(*args)

    with monkeypatch.context() as patched:
        patched.setattr(retrain, "fit_forest", fit_after_barrier)
        concurrent_history = run_retraining("together")
    assert [month.challenger_version for month in concurrent_history] == [1, 2]
    configure(retrain.MONTHS_AT_ONCE, 1)
    assert concurrent_history == run_retraining("in-turn")


def test_champion_is_evaluated_with_its_own_window_width(spark, small_book, tmp_path):
    def compute_champion_auc(window_days: int) -> float:
        registry = Registry(spark, small_book).copy_to(
            str(tmp_path / f"registry-{window_days}")
        )
        state_path = str(tmp_path / f"state-{window_days}")
        job = RetrainingJob(
            spark,
            registry.path,
            state_path,
            ForestParams(3, 3),
            design=TrainingConfig(window_days),
        )
        (month,) = job.run(read_log(spark, small_book), CUTOFFS[-1:]).collect()
        assert registry.widths()[month.challenger_version] == window_days
        return month.champion_auc

    assert compute_champion_auc(2) == compute_champion_auc(30)


def test_each_version_scores_with_its_stored_window_width(spark, small_book, written):
    rows = collect_rows(plans.configured_train_and_score(spark, small_book))
    new_version = Registry(spark, small_book).newest_version() + 1
    window_widths = {brute_force.champion_version(small_book): 30, new_version: 90}
    expected = run_sql(ACCOUNT_FEATURES_BY_WIDTH, small_book).to_pylist()
    trees = group_rows(
        collect_rows(written("registry-*/forest_trees.parquet")), "model_version"
    )
    assert group_rows(rows, "model_version").keys() == window_widths.keys()
    for version, version_rows in group_rows(rows, "model_version").items():
        velocities = {
            (row["account_id"], row["window_days"], row["max_velocity"])
            for row in version_rows
        }
        assert velocities == {
            (row["account_id"], row["window_days"], row["max_velocity"])
            for row in group_rows(expected, "window_days")[window_widths[version]]
        }
        assert {row["cluster"] for row in version_rows} == {0, 1, 2, 3}
        test_rows = group_rows(version_rows, "split")["test"]
        forest = [tree["nodes"] for tree in trees[version]]
        assert version_rows[0]["roc_auc"] == pytest.approx(
            brute_force.compute_auc(test_rows)
        )
        for row in test_rows:
            rounded = {name: round(row[name], 6) for name in PREDICTORS}
            assert row["probability"] == pytest.approx(
                brute_force.probability(forest, rounded)
            )
    (run_record,) = written("registry-*/runs.parquet").collect()
    assert (
        run_record.model_version,
        run_record.window_days,
        run_record.n_clusters,
    ) == (new_version, 90, 4)


def test_retraining_is_skipped_when_high_risk_class_cannot_be_split(
    spark, odd_book, tmp_path
):
    log_df = read_log(spark, odd_book)
    july = date(2025, 7, 1)
    assert get_min_class_size(log_df, july) < 2
    job = RetrainingJob(spark, str(tmp_path / "registry"), str(tmp_path / "state"))
    (month,) = job.run(log_df, [july]).collect()
    assert (month.challenger_version, month.promote) == (None, False)
    assert not (tmp_path / "registry").exists()
