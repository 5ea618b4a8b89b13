"""Fit, apply and validate the proxy risk label."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.operators import labeling, segments
from walletscore.operators.features import account_feature_rows
from walletscore.plans.book import AS_OF, CUTOFFS, copy_registry, read_log, read_rfm
from walletscore.session import run_concurrently
from walletscore.sources.registry import Registry
from walletscore.sources.scalers import load_scaler, save_scaler
from walletscore.sources.storage import materialize, new_run_folder, write_table
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL, RFM

CANDIDATE_CLUSTER_COUNTS = (2, 3, 4, 5)


def _build_labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = account_feature_rows(read_log(spark, data_dir), AS_OF)
    return labeling.with_labels(accounts, Registry(spark, data_dir).current_labeler())


def standardize_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize each account's recency, frequency and spend, and save the scaler for reuse."""
    accounts = materialize(read_rfm(spark, data_dir))
    scaler = labeling.fit_scaler(accounts)
    path = new_run_folder(spark, "scaler")
    save_scaler(spark, scaler, path)
    return accounts.select("*", *labeling.z_scores(load_scaler(spark, path)))


def kmeans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a labeler, then cluster the accounts. The least active cluster is high risk."""
    accounts = materialize(read_rfm(spark, data_dir))
    registry = Registry(spark, new_run_folder(spark, "registry"))
    return labeling.with_labels(
        accounts, registry.save_labeler(labeling.fit_labeler(accounts))
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start the current labeler from its centroids, save it, and summarize its clusters."""
    accounts = materialize(read_rfm(spark, data_dir))
    registry = copy_registry(spark, data_dir, "labelers")
    labeler, iterations = labeling.refit_labeler(accounts, registry.current_labeler())
    report = segments.centroid_report(accounts, registry.save_labeler(labeler))
    return report.withColumn("rounds", F.lit(iterations))


def cluster_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the k-means clusters for k = 2 to 5 to help choose k."""
    accounts = materialize(read_rfm(spark, data_dir))
    labelers_by_k = labeling.fit_labelers(accounts, CANDIDATE_CLUSTER_COUNTS)
    labelers = [replace(labeler, labeler_id=k) for k, labeler in labelers_by_k.items()]
    return segments.profile_clusters(accounts, labelers).selectExpr(
        *(
            "int(labeler_id) AS n_clusters",
            "cluster",
            "accounts",
            *segments.MEAN_COLUMNS,
            "cost",
        ),
        "sum(accounts) OVER (PARTITION BY labeler_id) AS total_accounts",
    )


def high_risk_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each labeler's clusters on the current log to check high risk is least active."""
    labelers = Registry(spark, data_dir).labelers()
    return segments.profile_clusters(read_rfm(spark, data_dir), labelers).drop("cost")


def proxy_risk_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's cluster and risk label under the current labeler."""
    labeler = Registry(spark, data_dir).current_labeler()
    labelled_df = labeling.with_labels(read_rfm(spark, data_dir), labeler)
    return labelled_df.selectExpr(
        ACCOUNT, *RFM, f"{labeler.labeler_id}L labeler_id", "cluster", LABEL
    )


def leakage_free_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training table of predictors and label, excluding columns that leak the label."""
    training_df = labeling.training_table(_build_labelled_features(spark, data_dir))
    return write_table(training_df, new_run_folder(spark, "training-table"))


def label_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count label agreements and flips between consecutive stored labelers."""
    labelers = Registry(spark, data_dir).labelers()
    return segments.labeler_agreement(read_rfm(spark, data_dir), labelers)


def label_stability_across_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the accounts with two different seeds and flag those whose label flips."""
    accounts = materialize(read_rfm(spark, data_dir))
    actions = [
        partial(labeling.fit_labeler, accounts, seed=DEFAULT_SEED + i) for i in range(2)
    ]
    for suffix, labeler in zip("ab", run_concurrently(spark, actions), strict=True):
        renames = {"cluster": f"cluster_{suffix}", LABEL: f"label_{suffix}"}
        accounts = labeling.with_labels(accounts, labeler).withColumnsRenamed(renames)
    return accounts.withColumn("flipped", F.expr("label_a != label_b")).drop(
        "label_a", "label_b"
    )


def monthly_label_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly transitions between low and high risk under the current labeler."""
    labeler = Registry(spark, data_dir).current_labeler()
    return segments.label_migration(read_log(spark, data_dir), labeler, CUTOFFS)


def risk_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, velocity, momentum and past fraud for the high- and low-risk segments."""
    labelled_df = _build_labelled_features(spark, data_dir)
    accounts = materialize(
        labelled_df.select(ACCOUNT, LABEL, "max_velocity", "avg_momentum")
    )
    return segments.risk_segments(accounts, read_log(spark, data_dir))


def customer_risk_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each customer's transactions made through high-risk accounts."""
    labels = materialize(proxy_risk_label(spark, data_dir).select(ACCOUNT, LABEL))
    return segments.customer_exposure(labels, read_log(spark, data_dir))
