"""Training and tuning jobs that fit a forest on the transaction log and register it."""

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.numeric import all_finite
from walletscore.jobs.ingest import ingest_deliveries
from walletscore.models.forest import FittedForest, ForestParams
from walletscore.models.labeler import Labeler
from walletscore.operators.evaluation import exact_auc
from walletscore.operators.explanations import contribution_summary
from walletscore.operators.features import FEATURES, account_feature_rows, invalid_rows
from walletscore.operators.labeling import N_CLUSTERS, fit_labeler, with_labels
from walletscore.operators.scoring import with_probability
from walletscore.operators.splitting import with_split
from walletscore.operators.training import BundlingParams, bundle_accounts, fit_forest
from walletscore.operators.tuning import N_TRIALS, Search
from walletscore.operators.validation import holdout_rows, train_rows
from walletscore.session import run_concurrently
from walletscore.sources.logs import read_transaction_log
from walletscore.sources.registry import Registry
from walletscore.sources.storage import write_table
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL, PREDICTORS, WINDOW_DAYS


@dataclass(frozen=True)
class TrainingConfig:
    """Data preparation settings. ``window_days`` and ``n_clusters`` are stored with the model."""

    window_days: int = WINDOW_DAYS
    n_clusters: int = N_CLUSTERS
    bundling: BundlingParams = BundlingParams()


def label_and_split(accounts: DataFrame, labeler: Labeler, seed: int) -> DataFrame:
    """Label and split stored account features. Rows missing a predictor are marked ``unused``."""
    labelled = with_labels(accounts, labeler)
    is_complete = all_finite(PREDICTORS)
    split = with_split(labelled.filter(is_complete), seed).drop("class_test_rows")
    return split.unionByName(
        labelled.filter(~is_complete).withColumn("split", F.lit("unused"))
    )


def _read_transactions(
    spark: SparkSession,
    log_path: str | None,
    deliveries_path: str | None,
    output_path: str,
) -> DataFrame:
    """Read the stored log, the accepted rows of CSV deliveries, or the union of both."""
    dfs = [read_transaction_log(spark, log_path)] if log_path else []
    if deliveries_path:
        dfs.append(
            ingest_deliveries(spark, deliveries_path, f"{output_path}/deliveries")
        )
    if not dfs:
        raise ValueError("training needs a log, deliveries or both")
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _prepare_training_data(
    log: DataFrame, output_path: str, as_of: datetime, seed: int, design: TrainingConfig
) -> tuple[Labeler, DataFrame]:
    """Compute features from the log; return a fitted labeler and the stored, labelled split."""

    def write_features() -> DataFrame:
        features = account_feature_rows(log, as_of, design.window_days)
        return write_table(features, f"{output_path}/features")

    write_invalid_rows = partial(
        write_table, invalid_rows(log), f"{output_path}/set_aside"
    )
    accounts, _ = run_concurrently(
        log.sparkSession, [write_features, write_invalid_rows]
    )
    labeler = fit_labeler(accounts, design.n_clusters, seed)
    return labeler, write_table(
        label_and_split(accounts, labeler, seed), f"{output_path}/split"
    )


def _register_models(
    registry: Registry,
    job: str,
    fitted: FittedForest,
    labeler: Labeler,
    split: DataFrame,
    design: TrainingConfig,
) -> tuple[int, float | None]:
    """Save the forest, labeler and run record; return the new version and its holdout AUC."""
    settings = {"window_days": design.window_days, "n_clusters": design.n_clusters}
    tasks = [
        partial(registry.register, fitted, **settings),
        partial(registry.save_labeler, labeler),
        lambda: exact_auc(with_probability(holdout_rows(split), fitted.forest)).first(),
    ]
    version, labeler, metrics = run_concurrently(registry.spark, tasks)
    record = asdict(fitted.params) | {
        "model_version": version,
        "labeler_id": labeler.labeler_id,
        "n_rows": metrics.positives + metrics.negatives,
        "positives": metrics.positives,
        "roc_auc": metrics.roc_auc,
    }
    registry.record_run(job, record | settings)
    return version, metrics.roc_auc


def train(
    spark: SparkSession,
    log_path: str | None,
    registry_path: str,
    output_path: str,
    as_of: datetime,
    deliveries_path: str | None = None,
    seed: int = DEFAULT_SEED,
    params: ForestParams = ForestParams(),
    design: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the log, on CSV deliveries not yet ingested, or on both, and register the result.

    The forest, labeler and holdout AUC are saved to the registry; the champion does not change.
    Returns every account with its features, label, split and probability, and the holdout AUC.
    """
    log = _read_transactions(spark, log_path, deliveries_path, output_path)
    labeler, split = _prepare_training_data(log, output_path, as_of, seed, design)
    fitted = fit_forest(
        bundle_accounts(train_rows(split), bundling=design.bundling), params, seed
    )
    _, auc = _register_models(
        Registry(spark, registry_path), "train", fitted, labeler, split, design
    )
    return with_probability(split, fitted.forest).select(
        *(ACCOUNT, *FEATURES, "cluster", LABEL, "split", "probability"),
        F.lit(auc).cast("double").alias("roc_auc"),
    )


def tune(
    spark: SparkSession,
    log_path: str | None,
    registry_path: str,
    output_path: str,
    as_of: datetime,
    deliveries_path: str | None = None,
    seed: int = DEFAULT_SEED,
    random_trials: int = N_TRIALS,
    guided_trials: int = 0,
    design: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Run a hyperparameter search, then refit, explain, register and promote the best forest.

    Promotion is unconditional. The same holdout is used to select the best trial and to report its
    AUC, so that metric is slightly optimistic. Returns the ``trials`` table.
    """
    log = _read_transactions(spark, log_path, deliveries_path, output_path)
    labeler, split = _prepare_training_data(log, output_path, as_of, seed, design)
    search = (
        Search(split, seed, design.bundling)
        .explore(random_trials)
        .refine(guided_trials)
    )
    best_model = search.refit_best()
    summary = contribution_summary(holdout_rows(split), best_model.forest)
    write_table(summary, f"{output_path}/contribution_summary")

    registry = Registry(spark, registry_path)
    version, _ = _register_models(registry, "tune", best_model, labeler, split, design)
    registry.set_alias(version)
    metadata_cols = {
        "train_rows": train_rows(split).agg(F.count("*")).scalar(),
        "test_rows": holdout_rows(split).agg(F.count("*")).scalar(),
        "champion_version": F.lit(registry.resolve().model_version).cast("bigint"),
    }
    return write_table(
        search.table().withColumns(metadata_cols), f"{output_path}/trials"
    )
