"""Random forest that scores individual transactions for fraud by value, channel and product.

Categories are target-encoded with their fraud rate in the training set, so tree splits separate
them by risk regardless of their names. Rare and unseen categories fall back to the overall rate.
Use a dedicated registry for this model, since its versions cannot score accounts.
"""

from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.numeric import all_finite
from walletscore.models.forest import ForestParams
from walletscore.operators.evaluation import average_precision
from walletscore.operators.scoring import with_probability
from walletscore.operators.skew import lookup_join
from walletscore.operators.splitting import CLASSES, class_sizes, with_split
from walletscore.operators.training import BundlingParams, bundle_accounts, fit_forest
from walletscore.operators.validation import holdout_rows, train_rows
from walletscore.sources.logs import read_transaction_log
from walletscore.sources.registry import Registry
from walletscore.sources.storage import materialize, scratch_scope, write_table
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL

CATEGORICAL_COLUMNS = ("channel_id", "product_category")
MIN_CATEGORY_ROWS = 50

# Use fine bins in the upper tail, where fraud is concentrated. The last holds 0.007% of values.
_FINE_TAIL_BINNING = BundlingParams(bins=32, tail_bins=12)
_SELECTED_COLUMNS = (
    "transaction_id",
    ACCOUNT,
    "value",
    *CATEGORICAL_COLUMNS,
    "fraud_result",
)
_PREDICTORS = ("value", *(f"{name}_rate" for name in CATEGORICAL_COLUMNS))


def _category_key(name: str) -> Column:
    """Build a non-null join key such as ``channel_id=web``, or just the column name for nulls."""
    return F.concat_ws("=", F.lit(name), name)


def category_rates(df: DataFrame) -> DataFrame:
    """Compute the fraud ``rate`` per frequent ``category``; the null key holds the overall rate."""
    exploded_df = df.select(
        LABEL,
        F.explode(F.array(*map(_category_key, CATEGORICAL_COLUMNS))).alias("category"),
    )
    rates_df = exploded_df.rollup("category").agg(
        F.avg(LABEL).alias("rate"), F.count("*").alias("n_rows")
    )
    return rates_df.filter(f"n_rows >= {MIN_CATEGORY_ROWS} OR category IS NULL").drop(
        "n_rows"
    )


def with_category_rates(df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Target-encode the categorical columns using a stored ``category_rates`` table."""
    overall_rate = rates_df.filter("category IS NULL").first().rate
    for name in CATEGORICAL_COLUMNS:
        joined_df = lookup_join(
            df.withColumn("category", _category_key(name)), rates_df, "category", "left"
        )
        rate = F.coalesce("rate", F.lit(overall_rate)).alias(f"{name}_rate")
        df = joined_df.select(*df.columns, rate)
    return df


def _rates_path(registry: Registry, version: int) -> str:
    return f"{registry.path}/category_rates/version-{version}"


def score_transactions(df: DataFrame, registry: Registry, version: int) -> DataFrame:
    """Add a model version's fraud ``probability``, null only for missing or non-finite values."""
    rates_df = df.sparkSession.read.parquet(_rates_path(registry, version))
    scored_df = with_probability(
        with_category_rates(df, rates_df), registry.load_forest(version)
    )
    return scored_df.select(*df.columns, "probability")


@scratch_scope()
def train_fraud_forest(
    spark: SparkSession,
    log_path: str,
    registry_path: str,
    output_path: str,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(max_depth=10),
) -> DataFrame:
    """Fit and register a class-balanced forest on rows with a finite value and a valid fraud label.

    Returns those rows with their ``split`` and ``probability``, plus the holdout
    ``average_precision``, which is also recorded in the registry.
    """
    log_df = read_transaction_log(spark, log_path).select(*_SELECTED_COLUMNS)
    valid_df = log_df.filter(
        all_finite(["value"]) & F.col("fraud_result").isin(*CLASSES)
    )
    valid_df = valid_df.withColumns(
        {LABEL: F.col("fraud_result"), "row_key": F.xxhash64(*_SELECTED_COLUMNS)}
    )
    class_counts = class_sizes(valid_df)
    if rare_classes := [label for label in CLASSES if class_counts.get(label, 0) < 2]:
        raise ValueError(
            f"class {rare_classes[0]} has fewer than two rows, so it cannot be on both sides"
        )

    split_df = materialize(with_split(valid_df, seed, key=["row_key"]))
    rates_df = materialize(category_rates(train_rows(split_df)))
    encoded_df = with_category_rates(train_rows(split_df), rates_df)
    model = fit_forest(
        bundle_accounts(encoded_df, _PREDICTORS, _FINE_TAIL_BINNING, ["row_key"]),
        params,
        seed,
    )
    registry = Registry(spark, registry_path)
    version = registry.register(model)
    write_table(rates_df, _rates_path(registry, version))

    scored_df = score_transactions(
        split_df.select(*_SELECTED_COLUMNS, "split"), registry, version
    )
    scored_df = write_table(scored_df, f"{output_path}/scores")
    metrics = average_precision(holdout_rows(scored_df), "fraud_result").first()
    registry.record_run(
        "fraud", asdict(params) | metrics.asDict() | {"model_version": version}
    )
    return scored_df.withColumn(
        "average_precision", F.lit(metrics.average_precision).cast("double")
    )
