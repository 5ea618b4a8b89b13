"""Reports on the composition of risk segments and their stability across labelers and months."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal, create_literal_df
from walletscore.models.labeler import Labeler
from walletscore.operators.features import rfm_snapshots
from walletscore.operators.labeling import labelers_literal, with_cluster, with_labels
from walletscore.operators.quantiles import exact_quantiles
from walletscore.operators.skew import lookup_join
from walletscore.sources.storage import materialize
from walletscore.vocabulary import ACCOUNT, LABEL, RFM

_RFM_SUFFIXES = ("recency", "count", "sum")
MEAN_COLUMNS = tuple(f"mean_{suffix}" for suffix in _RFM_SUFFIXES)
CENTRE_COLUMNS = tuple(f"centre_{suffix}" for suffix in _RFM_SUFFIXES)


def _max_cluster_count(labelers: Sequence[Labeler]) -> int:
    return max(len(labeler.centroids) for labeler in labelers)


def profile_clusters(accounts_df: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    """Compute the size, means and cost of each labeler's non-empty clusters in a single pass.

    Means are in original units, and ``cost`` is the standardised within-cluster sum of squares.
    ``is_least_active`` flags the labeler's cluster with the lowest mean count, which should still
    be the one flagged ``is_stored_high_risk``.
    """
    per_labeler_df = accounts_df.select(
        *RFM, F.explode(labelers_literal(labelers)).alias("labeler")
    )
    variance_sql = " + ".join(
        f"var_pop({feature} / labeler.scales[{i}])" for i, feature in enumerate(RFM)
    )
    activity_window = Window.partitionBy("labeler_id").orderBy("mean_count", "cluster")
    return (
        with_cluster(per_labeler_df, "labeler", _max_cluster_count(labelers), "cluster")
        .groupBy("labeler.labeler_id", "labeler.high_risk_cluster", "cluster")
        .agg(
            F.count("*").alias("accounts"),
            *(
                F.avg(feature).alias(name)
                for feature, name in zip(RFM, MEAN_COLUMNS, strict=True)
            ),
            F.expr(f"count(*) * ({variance_sql}) AS cost"),
        )
        .withColumn("is_least_active", F.row_number().over(activity_window) == 1)
        .withColumn("is_stored_high_risk", F.expr("cluster = high_risk_cluster"))
        .drop("high_risk_cluster")
    )


def centroid_report(accounts_df: DataFrame, labeler: Labeler) -> DataFrame:
    """Return each cluster's centroid in original units and its number of assigned accounts."""
    rows = [
        {
            "cluster": cluster,
            LABEL: int(cluster == labeler.high_risk_cluster),
            **{
                name: centroid[i] * labeler.scales[i] + labeler.means[i]
                for i, name in enumerate(CENTRE_COLUMNS)
            },
        }
        for cluster, centroid in enumerate(labeler.centroids)
    ]
    schema = f"cluster int, {LABEL} int, " + ", ".join(
        f"{name} double" for name in CENTRE_COLUMNS
    )
    return (
        create_literal_df(accounts_df.sparkSession, rows, schema)
        .join(
            with_labels(accounts_df, labeler).groupBy("cluster").count(),
            "cluster",
            "left",
        )
        .selectExpr("cluster", "coalesce(count, 0) AS accounts", *CENTRE_COLUMNS, LABEL)
    )


def labeler_agreement(accounts_df: DataFrame, labelers: Sequence[Labeler]) -> DataFrame:
    """Count matching and changed labels between consecutive labelers on the same accounts."""
    labeler_pairs = F.arrays_zip(
        labelers_literal(labelers[:-1]).alias("a"),
        labelers_literal(labelers[1:]).alias("b"),
    )
    labelled_df = accounts_df.select(*RFM, F.inline(labeler_pairs))
    for side in "ab":
        labelled_df = with_cluster(
            labelled_df, side, _max_cluster_count(labelers), f"cluster_{side}"
        )
    high_risk_a, high_risk_b = (
        f"(cluster_{side} = {side}.high_risk_cluster)" for side in "ab"
    )
    outcomes = {
        "both_low": f"NOT {high_risk_a} AND NOT {high_risk_b}",
        "both_high": f"{high_risk_a} AND {high_risk_b}",
        "low_to_high": f"NOT {high_risk_a} AND {high_risk_b}",
        "high_to_low": f"{high_risk_a} AND NOT {high_risk_b}",
    }
    counts_df = labelled_df.groupBy(F.col("a.labeler_id").alias("labeler_a")).agg(
        *(
            F.expr(f"count_if({condition}) AS {name}")
            for name, condition in outcomes.items()
        ),
        F.expr(f"count_if({high_risk_a} = {high_risk_b}) / count(*) AS agreement"),
    )
    id_pairs = [
        {"labeler_a": a.labeler_id, "labeler_b": b.labeler_id}
        for a, b in pairwise(labelers)
    ]
    return (
        create_literal_df(
            accounts_df.sparkSession, id_pairs, "labeler_a bigint, labeler_b bigint"
        )
        .join(counts_df, "labeler_a", "left")
        .fillna(0, list(outcomes))
    )


def label_migration(
    transactions_df: DataFrame, labeler: Labeler, cutoffs: Sequence[date]
) -> DataFrame:
    """Count account transitions among ``new``, ``low`` and ``high`` between consecutive cutoffs."""
    account_window = Window.partitionBy(ACCOUNT).orderBy("cutoff")
    from_state_window = Window.partitionBy("cutoff", "from_state")
    return (
        with_labels(rfm_snapshots(transactions_df, cutoffs), labeler)
        .selectExpr(ACCOUNT, "cutoff", f"if({LABEL} = 1, 'high', 'low') AS to_state")
        .withColumn("from_state", F.lag("to_state", default="new").over(account_window))
        .filter(f"cutoff > DATE '{min(cutoffs).isoformat()}'")
        .groupBy("cutoff", "from_state", "to_state")
        .agg(F.count("*").alias("accounts"))
        .withColumn(
            "share", F.col("accounts") / F.sum("accounts").over(from_state_window)
        )
    )


def risk_segments(labelled_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Summarise the size, velocity, momentum and fraud history of the low- and high-risk segments.

    ``labelled_df`` holds materialized account features with their label. Medians are exact.
    """
    metric_columns = {"velocity": "max_velocity", "momentum": "avg_momentum"}
    by_segment_df = labelled_df.selectExpr(
        *(
            f"if({LABEL} = {label}, {column}, NULL) AS {name}_{label}"
            for name, column in metric_columns.items()
            for label in (0, 1)
        )
    )
    medians = exact_quantiles(by_segment_df, by_segment_df.columns, [Fraction(1, 2)])
    agg_exprs = []
    for name, column in metric_columns.items():
        segment_medians = [
            medians.get(f"{name}_{label}", [None])[0] for label in (0, 1)
        ]
        agg_exprs.append(F.avg(column).alias(f"mean_{name}"))
        agg_exprs.append(
            F.get(nested_literal(segment_medians, "array<double>"), LABEL).alias(
                f"median_{name}"
            )
        )

    agg_exprs.append(F.count("had_fraud").alias("fraud_accounts"))
    fraud_accounts_df = (
        transactions_df.filter("fraud_result = 1")
        .selectExpr(ACCOUNT, "true AS had_fraud")
        .distinct()
    )
    return (
        labelled_df.join(fraud_accounts_df, ACCOUNT, "left")
        .groupBy(LABEL)
        .agg(F.count("*").alias("accounts"), *agg_exprs)
        .selectExpr(
            LABEL,
            "accounts",
            "accounts / sum(accounts) OVER () AS share",
            f"* EXCEPT ({LABEL}, accounts)",
        )
    )


def customer_exposure(labelled_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Return each customer's account and transaction counts and exposure to high-risk accounts.

    The join key can be skewed: accounts are shared, and a payout account may have any number of
    customers. ``labelled_df`` holds the materialized label of each account.
    """
    customer_accounts_df = (
        transactions_df.filter(f"customer_id IS NOT NULL AND {ACCOUNT} IS NOT NULL")
        .groupBy("customer_id", ACCOUNT)
        .agg(F.count("*").alias("txns"))
    )
    agg_exprs = (
        "count(*) AS accounts",
        f"count_if({LABEL} = 1) AS high_risk_accounts",
        "sum(txns) AS txns",
        f"sum(if({LABEL} = 1, txns, 0)) / sum(txns) AS high_risk_txn_share",
    )
    joined_df = lookup_join(
        materialize(customer_accounts_df),
        labelled_df.select(ACCOUNT, LABEL),
        ACCOUNT,
        "left",
    )
    return joined_df.groupBy("customer_id").agg(*map(F.expr, agg_exprs))
