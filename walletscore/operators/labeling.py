"""Proxy risk labels: cluster accounts by RFM and label the least active cluster as high risk."""

from collections.abc import Sequence
from dataclasses import asdict, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal
from walletscore.functions.numeric import all_finite
from walletscore.models.labeler import LABELER_SCHEMA, Labeler, Scaler
from walletscore.operators import kmeans
from walletscore.session import run_concurrently
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL, PREDICTORS, RFM

N_CLUSTERS = 3
N_STARTS = 10
Z_COLUMNS = ("z_recency", "z_count", "z_sum")


def fit_scaler(accounts: DataFrame) -> Scaler:
    """Compute means and population standard deviations. Constant columns get scale 1, so z = 0."""
    statistics = (
        F.expr(f"""CASE WHEN min({x}) < max({x}) THEN array(avg({x}), stddev_pop({x}))
            ELSE array(coalesce(double(min({x})), 0D), 1D) END""") for x in RFM
    )
    means, scales = zip(*accounts.agg(*statistics).first(), strict=True)
    return Scaler(list(means), list(scales))


def z_scores(scaler: Scaler) -> list[Column]:
    """Return the standardised recency, count and sum columns."""
    return [
        F.expr(f"({x} - {mean!r}D) / {scale!r}D AS {z}")
        for x, z, mean, scale in zip(
            RFM, Z_COLUMNS, scaler.means, scaler.scales, strict=True
        )
    ]


def _as_labeler(scaler: Scaler, clustering: kmeans.Clustering) -> Labeler:
    """Number the clusters by ascending mean frequency, so that high risk is always cluster 0."""
    order = np.lexsort(
        [clustering.means[:, RFM.index("txn_count")], clustering.sizes == 0]
    )
    return Labeler(scaler.means, scaler.scales, clustering.centroids[order].tolist(), 0)


def fit_labelers(
    accounts: DataFrame,
    cluster_counts: Sequence[int],
    seed: int = DEFAULT_SEED,
    n_starts: int = N_STARTS,
) -> dict[int, Labeler]:
    """Fit a labeler for each cluster count, keeping the lowest-cost fit of ``n_starts`` starts.

    Cost never increases with the cluster count: a fit that costs more than the next smaller one is
    rerun from that one's means. Materialize ``accounts`` first, as it is scanned every iteration.
    """
    scaler = fit_scaler(accounts)
    points = accounts.select(*z_scores(scaler))
    summary = kmeans.Summary.of(points)
    if not len(summary.weights):
        raise ValueError("cannot fit a labeler without accounts")
    counts = sorted(cluster_counts)
    fits = run_concurrently(
        accounts.sparkSession,
        [
            lambda k=k: kmeans.fit_best_clustering(
                points, summary.starts(k, n_starts, seed)
            )
            for k in counts
        ],
    )
    for i in range(1, len(counts)):
        if fits[i].cost_about_means > fits[i - 1].cost_about_means:
            initial_centroids = np.resize(fits[i - 1].means, (counts[i], len(RFM)))
            fits[i] = kmeans.fit_best_clustering(points, [initial_centroids])
    return {
        count: _as_labeler(scaler, fit) for count, fit in zip(counts, fits, strict=True)
    }


def fit_labeler(
    accounts: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = DEFAULT_SEED
) -> Labeler:
    """Fit one labeler on materialized accounts. The same seed gives the same labels."""
    return fit_labelers(accounts, [n_clusters], seed)[n_clusters]


def refit_labeler(accounts: DataFrame, labeler: Labeler) -> tuple[Labeler, int]:
    """Warm-start a labeler on the current accounts and return it with the iteration count.

    Scaling, cluster numbers and the high-risk cluster persist, so labels do not flip between runs.
    """
    points = accounts.select(*z_scores(labeler))
    centroids, n_iter = kmeans.warm_start(
        points, np.array(labeler.centroids, dtype=float)
    )
    return replace(labeler, centroids=centroids.tolist(), labeler_id=None), n_iter


def labelers_literal(labelers: Sequence[Labeler]) -> Column:
    """Return the labelers as a literal array of structs."""
    return nested_literal(
        [asdict(labeler) for labeler in labelers], f"array<struct<{LABELER_SCHEMA}>>"
    )


def with_cluster(
    accounts: DataFrame, labeler_col: str, n_clusters: int, output_col: str
) -> DataFrame:
    """Add the nearest cluster using the ``labeler_col`` struct. The lowest index wins ties."""
    point = [
        f"({x} - {labeler_col}.means[{i}]) / {labeler_col}.scales[{i}]"
        for i, x in enumerate(RFM)
    ]
    distances = kmeans.squared_distances(point, f"{labeler_col}.centroids", n_clusters)
    return (
        accounts.withColumn("distances", F.expr(distances))
        .withColumn(output_col, F.expr(kmeans.nearest_centroid_index("distances")))
        .drop("distances")
    )


def with_labels(accounts: DataFrame, labeler: Labeler) -> DataFrame:
    """Add each account's ``cluster`` and ``is_high_risk``. Supports streaming DataFrames."""
    with_labeler = accounts.withColumn(
        "labeler", nested_literal(asdict(labeler), LABELER_SCHEMA)
    )
    return (
        with_cluster(with_labeler, "labeler", len(labeler.centroids), "cluster")
        .withColumn(LABEL, F.expr(f"int(cluster = {labeler.high_risk_cluster})"))
        .drop("labeler")
    )


def check_label_leakage(predictors: Sequence[str]) -> None:
    """Raise if a predictor is the key, the label or one of the columns that define the label."""
    forbidden = {ACCOUNT, LABEL, "cluster", *RFM, *Z_COLUMNS}
    leaks = [name for name in predictors if name.lower() in forbidden]
    if leaks:
        raise ValueError(f"these columns would leak the label: {', '.join(leaks)}")


def training_table(
    labelled: DataFrame, predictors: Sequence[str] = PREDICTORS
) -> DataFrame:
    """Select the key, predictors and label for accounts whose predictors are all finite."""
    check_label_leakage(predictors)
    as_doubles = (f"double({name}) AS {name}" for name in predictors)
    return labelled.filter(all_finite(predictors)).selectExpr(
        ACCOUNT, *as_doubles, LABEL
    )
