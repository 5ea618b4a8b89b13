import random

import numpy as np
import pytest

from tests import brute_force
from tests.building import collect_by_key, make_df, collect_rows, read_rows
from walletscore.models.labeler import Labeler
from walletscore.operators import kmeans, labeling
from walletscore.plans import labels
from walletscore.plans.book import read_rfm
from walletscore.vocabulary import RFM

RFM_SCHEMA = (
    "account_id bigint, recency_days bigint, txn_count bigint, amount_sum double"
)


def make_rfm_df(spark, points):
    return make_df(
        spark,
        RFM_SCHEMA,
        [(account_id, *point) for account_id, point in enumerate(points)],
    )


def fit_cluster_labels(accounts_df, **options):
    labeled_df = labeling.with_labels(
        accounts_df, labeling.fit_labeler(accounts_df, **options)
    )
    return [
        row["cluster"]
        for _, row in sorted(collect_by_key(labeled_df, "account_id").items())
    ]


def assert_near_optimal_clustering(accounts: list[dict], cluster_col: str) -> None:
    points = brute_force.standardise_features(accounts)
    clusters = np.array([account[cluster_col] for account in accounts])
    assert set(clusters) == {0, 1, 2}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)]
    )
    assert list(centroids[:, 1]) == sorted(centroids[:, 1])
    assert (
        brute_force.assign_nearest_centroids(points, centroids) == clusters
    ).mean() >= 0.98
    assert brute_force.clustering_cost(
        points, clusters
    ) <= 1.1 * brute_force.find_min_clustering_cost(points, 3)


def test_fit_recovers_synthetic_clusters_ordered_by_activity(spark):
    rng = random.Random(0)
    centroids = [(5, 100, 20_000), (300, 2, 50), (30, 20, 2000)]
    points = [
        [value + rng.randrange(3) for value in centroid]
        for centroid in centroids
        for _ in range(40)
    ]
    assert (
        fit_cluster_labels(make_rfm_df(spark, points)) == [2] * 40 + [0] * 40 + [1] * 40
    )


def test_three_distinct_points_form_three_clusters_even_when_close(spark):
    points = [(0, 1, 0.0)] * 5 + [(0, 2, 0.0)] * 5 + [(0, 10**7, 0.0)]
    assert fit_cluster_labels(make_rfm_df(spark, points)) == [0] * 5 + [1] * 5 + [2]


def test_identical_accounts_share_a_cluster_and_have_zero_z_scores(spark):
    accounts_df = make_rfm_df(spark, [(3, 3, 0.1)] * 7)
    assert fit_cluster_labels(accounts_df) == [0] * 7
    z_scores_df = accounts_df.select(
        *labeling.z_scores(labeling.fit_scaler(accounts_df))
    )
    assert set(z_scores_df.collect()) == {(0, 0, 0)}


def test_fit_raises_on_empty_input(spark):
    with pytest.raises(ValueError, match="without accounts"):
        labeling.fit_labeler(make_rfm_df(spark, []))


def test_seeded_fit_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    accounts_df = make_rfm_df(
        spark, [[rng.randrange(99) for _ in RFM] for _ in range(300)]
    )
    assert fit_cluster_labels(accounts_df, seed=5) == fit_cluster_labels(
        accounts_df.repartition(3), seed=5
    )


def test_summary_grid_is_bounded_and_independent_of_row_count(spark):
    def build_summary(copies: int) -> kmeans.Summary:
        df = spark.range(5000 * copies).selectExpr("id % 5000 AS no")
        return kmeans.Summary.of(
            df.selectExpr("tan(no) AS x", "pow(sin(no * no), -9) AS y"), 10
        )

    baseline = build_summary(1)
    replicated = build_summary(40)
    assert len(baseline.weights) <= 100 and baseline.weights.sum() == 5000
    assert (replicated.weights == 40 * baseline.weights).all()


def test_ties_use_lowest_cluster_id_and_empty_clusters_keep_their_centroids(spark):
    labeler = Labeler(
        [0, 0, 0], [1, 1, 1], [[9, 9, 9], [2, 0, 0], [0, 0, 0]], high_risk_cluster=1
    )
    accounts_df = make_rfm_df(spark, [(1, 0, 0.0)])
    assert labeling.with_labels(accounts_df, labeler).first()[-2:] == (1, 1)
    refitted, iterations = labeling.refit_labeler(accounts_df, labeler)
    assert (refitted.centroids, iterations) == ([[9, 9, 9], [1, 0, 0], [0, 0, 0]], 2)


@pytest.mark.parametrize(
    "leak", ["account_id", "recency_days", "Txn_Count", "amount_sum", "is_high_risk"]
)
def test_training_table_rejects_predictors_that_leak_the_label(spark, leak):
    with pytest.raises(ValueError, match=leak):
        labeling.training_table(spark.range(1), ["amount_mean", leak])


def test_kmeans_segments_are_near_optimal(spark, any_book):
    accounts = collect_rows(labels.kmeans_segments(spark, any_book))
    assert len(accounts) == read_rfm(spark, any_book).count()
    assert_near_optimal_clustering(accounts, "cluster")
    assert all(row["is_high_risk"] == (row["cluster"] == 0) for row in accounts)


def test_labels_are_stable_across_seeds(spark, book):
    accounts = collect_rows(labels.label_stability_across_fits(spark, book))
    assert_near_optimal_clustering(accounts, "cluster_a")
    assert_near_optimal_clustering(accounts, "cluster_b")
    assert all(
        row["flipped"] == ((row["cluster_a"] == 0) != (row["cluster_b"] == 0))
        for row in accounts
    )
    assert sum(row["flipped"] for row in accounts) <= 0.05 * len(accounts)


def test_warm_start_matches_lloyds_algorithm(spark, any_book):
    latest_labeler = max(
        read_rows(any_book, "labelers"), key=lambda row: row["labeler_id"]
    )
    rfm = np.array(read_rfm(spark, any_book).select(*RFM).collect())
    points = (rfm - latest_labeler["means"]) / latest_labeler["scales"]
    centroids, iterations = brute_force.run_lloyd_kmeans(
        points, np.array(latest_labeler["centroids"]), 1e-4
    )
    sizes = np.bincount(
        brute_force.assign_nearest_centroids(points, centroids), minlength=3
    )
    unscaled_centroids = centroids * latest_labeler["scales"] + latest_labeler["means"]
    expected = [
        (
            i,
            sizes[i],
            *unscaled_centroids[i],
            i == latest_labeler["high_risk_cluster"],
            iterations,
        )
        for i in range(3)
    ]
    np.testing.assert_allclose(
        sorted(labels.kmeans_warm_start(spark, any_book).collect()), expected
    )


def test_cluster_count_sweep_accounts_for_total_variance_with_non_increasing_cost(
    spark, any_book
):
    rfm = np.array(read_rfm(spark, any_book).select(*RFM).collect())
    report = np.array(sorted(labels.cluster_count_sweep(spark, any_book).collect()))
    costs = []
    for k in range(2, 6):
        cluster_rows = report[report[:, 0] == k]
        sizes = cluster_rows[:, 2]
        means = cluster_rows[:, 3:6]
        cost = cluster_rows[:, 6].sum()
        assert list(cluster_rows[:, 1]) == list(range(k))
        assert list(means[:, 1]) == sorted(means[:, 1])
        assert {sizes.sum(), *cluster_rows[:, 7]} == {len(rfm)}
        between_cluster_ss = sizes @ (
            ((means - rfm.mean(axis=0)) / rfm.std(axis=0)) ** 2
        ).sum(axis=1)
        assert cost + between_cluster_ss == pytest.approx(3 * len(rfm))
        costs.append(cost)
    assert costs == sorted(costs, reverse=True)
