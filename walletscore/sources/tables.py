"""Schemas and readers for the lender's tables."""

from pyspark.sql import DataFrame, SparkSession

# Transaction fields, in the column order used by the log and CSV deliveries.
TRANSACTION_TYPES = {
    "transaction_id": "bigint",
    "account_id": "bigint",
    "customer_id": "bigint",
    "amount": "decimal(18,2)",
    "value": "double",
    "ts": "timestamp",
    "channel_id": "string",
    "product_category": "string",
    "currency_code": "string",
    "country_code": "int",
    "provider_id": "string",
    "pricing_strategy": "int",
    "fraud_result": "int",
}
TRANSACTION_COLUMNS = tuple(TRANSACTION_TYPES)
TRANSACTION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in TRANSACTION_TYPES.items()
)

NODES_TYPE = (
    "array<struct<feature string, split_value double, left_child int, right_child int, "
    "weight_0 double, weight_1 double>>"
)

SCHEMAS = {
    "txn_log": f"{TRANSACTION_SCHEMA}, loaded_at timestamp",
    "txn_feed": (
        "line_id bigint, file_name string, line_no int, delivered_at timestamp, line string"
    ),
    "score_requests": "request_id bigint, received_at timestamp, body string",
    "applicants": (
        "applicant_id bigint, account_id bigint, applied_at timestamp, amount_mean double, "
        "max_velocity double, avg_momentum double, threshold double"
    ),
    "training_rows": (
        "account_id bigint, amount_mean double, avg_momentum double, max_velocity double, "
        "is_high_risk int"
    ),
    "audit_log": (
        "logged_at timestamp, amount_mean double, max_velocity double, avg_momentum double, "
        "threshold double, is_high_risk int, probability double"
    ),
    "model_versions": (
        "model_version bigint, created_at timestamp, n_estimators int, max_depth int, "
        "min_samples_leaf int, window_days int, n_clusters int, run_id string"
    ),
    "forest_trees": (
        f"tree_id bigint, model_version bigint, nodes {NODES_TYPE}, predictors array<string>, "
        "run_id string"
    ),
    "model_aliases": "seq bigint, alias_name string, model_version bigint, set_at timestamp",
    "labelers": (
        "labeler_id bigint, fitted_at timestamp, means array<double>, scales array<double>, "
        "centroids array<array<double>>, high_risk_cluster int, run_id string"
    ),
    "runs": (
        "run_id string, job string, recorded_at timestamp, model_version bigint, "
        "labeler_id bigint, n_estimators int, max_depth int, min_samples_leaf int, "
        "window_days int, n_clusters int, n_rows bigint, positives bigint, roc_auc double, "
        "average_precision double"
    ),
}


def table_path(base_path: str, name: str) -> str:
    """Return the named table's path under ``base_path``. It may be a file or a directory."""
    return f"{base_path}/{name}.parquet"


def read_with_schema(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read Parquet from ``path`` using the named table's schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the named table under ``base_path``."""
    return read_with_schema(spark, name, table_path(base_path, name))
