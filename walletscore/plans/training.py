"""Split the training data, and fit, tune and validate the random forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.jobs.fraud import train_fraud_forest
from walletscore.jobs.retrain import RetrainingJob
from walletscore.jobs.score import score_applicants, score_with_versions
from walletscore.jobs.train import TrainingConfig, train, tune
from walletscore.models.forest import ForestParams
from walletscore.operators import splitting, validation
from walletscore.operators.evaluation import exact_auc
from walletscore.operators.scoring import CONTRIBUTION_COLUMNS
from walletscore.operators.training import bundle_accounts, fit_forest
from walletscore.operators.tuning import Search
from walletscore.plans.book import (
    AS_OF,
    CUTOFFS,
    copy_registry,
    read_labelled,
    read_log,
)
from walletscore.plans.ingest import restore_deliveries
from walletscore.session import run_concurrently
from walletscore.sources.registry import Registry
from walletscore.sources.storage import materialize, new_run_folder, write_table
from walletscore.sources.tables import read_table, table_path
from walletscore.vocabulary import ACCOUNT, LABEL

SHALLOW_FOREST = ForestParams(max_depth=10)
_HYPERPARAMETERS = ("n_estimators", "max_depth", "min_samples_leaf")


def _materialize_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(splitting.with_split(read_labelled(spark, data_dir)))


def _register_new_forest(spark: SparkSession, data_dir: str) -> tuple[Registry, int]:
    actions = [
        lambda: copy_registry(
            spark, data_dir, "model_versions", "forest_trees", "model_aliases"
        ),
        lambda: fit_forest(
            bundle_accounts(read_labelled(spark, data_dir)), SHALLOW_FOREST
        ),
    ]
    registry, model = run_concurrently(spark, actions)
    return registry, registry.register(model)


def production_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label accounts from the log and raw deliveries, save a forest and labeler, and report AUC."""
    output_dir = new_run_folder(spark, "training")
    log_path = table_path(data_dir, "txn_log")
    deliveries = restore_deliveries(spark, data_dir)
    return train(
        spark, log_path, f"{output_dir}/registry", output_dir, AS_OF, deliveries
    )


def tune_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five tuning trials on the log, then refit, explain and promote the best forest."""
    registry = copy_registry(spark, data_dir)
    output_dir = new_run_folder(spark, "tuning")
    trials = tune(
        spark, table_path(data_dir, "txn_log"), registry.path, output_dir, AS_OF
    )
    return trials.select(
        "trial",
        *_HYPERPARAMETERS,
        "train_rows",
        "test_rows",
        "roc_auc",
        "is_best",
        "champion_version",
    )


def configured_train_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with a 90-day window and four clusters, then score with that model and the champion.

    Each model uses its own feature window.
    """
    registry = copy_registry(spark, data_dir)
    output_dir = new_run_folder(spark, "training")
    log_path = table_path(data_dir, "txn_log")
    config = TrainingConfig(window_days=90, n_clusters=4)
    training_df = train(
        spark, log_path, registry.path, output_dir, AS_OF, design=config
    )
    versions = [registry.newest_version(), registry.resolve().model_version]
    scores = score_with_versions(spark, log_path, registry.path, versions, AS_OF)
    labelled_df = scores.join(
        training_df.select(ACCOUNT, "cluster", LABEL, "split"), ACCOUNT
    )
    saved_scores = write_table(labelled_df, f"{output_dir}/scores")
    auc_by_version = F.broadcast(
        exact_auc(validation.holdout_rows(saved_scores), ["model_version"])
    )
    scores_with_auc = saved_scores.join(auc_by_version, "model_version", "left")
    return scores_with_auc.select(
        *saved_scores.drop("probability").columns, "probability", "roc_auc"
    )


def txn_fraud_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud model on value, channel and product, and score each transaction."""
    output_dir = new_run_folder(spark, "fraud")
    return train_fraud_forest(
        spark, table_path(data_dir, "txn_log"), f"{output_dir}/registry", output_dir
    )


def gated_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain at each of twelve month ends, promoting a model only if its AUC is higher.

    The first run covers six months. The second is given all twelve and resumes from the seventh.
    """
    registry = copy_registry(spark, data_dir)
    state_dir = new_run_folder(spark, "retraining")
    txn_log = read_log(spark, data_dir)
    RetrainingJob(spark, registry.path, state_dir).run(
        txn_log, CUTOFFS[: len(CUTOFFS) // 2]
    )
    return RetrainingJob(spark, registry.path, state_dir).run(txn_log, CUTOFFS)


def train_register_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, register and promote a forest, then load it by alias to score and explain applicants."""
    registry, version = _register_new_forest(spark, data_dir)
    registry.set_alias(version)
    applicants_path = table_path(data_dir, "applicants")
    output_dir = new_run_folder(spark, "serving")
    decisions = score_applicants(
        spark, applicants_path, registry.path, output_dir, f"{output_dir}/audit", AS_OF
    )
    return decisions.selectExpr(
        *(
            "applicant_id",
            "model_version",
            "threshold AS threshold_used",
            "probability",
            LABEL,
        ),
        *("base_value", *CONTRIBUTION_COLUMNS),
    )


def model_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest, register it as the next model version, and read back its trees."""
    registry, version = _register_new_forest(spark, data_dir)
    return registry.trees_of(version).drop("predictors")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split labelled accounts 80/20 at random, reproducibly and with exact class proportions."""
    return splitting.with_split(
        read_table(spark, data_dir, "training_rows").select(ACCOUNT, LABEL)
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight the training rows so that each class has the same total weight."""
    return splitting.with_balanced_weights(
        read_labelled(spark, data_dir).select(ACCOUNT, LABEL)
    )


def forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-weighted forest and return each account's probability with the holdout AUC."""
    scored_df = validation.fit_and_score(
        _materialize_split(spark, data_dir), ForestParams()
    )
    return scored_df.select(ACCOUNT, LABEL, "split", "probability", "roc_auc")


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five random search trials on one holdout set and return their predictions and AUCs."""
    search = Search(_materialize_split(spark, data_dir)).explore()
    write_table(search.table(), new_run_folder(spark, "trials"))
    return search.predictions().select(
        "trial",
        ACCOUNT,
        LABEL,
        "split",
        *_HYPERPARAMETERS,
        "probability",
        "roc_auc",
        "is_best",
    )


def bayesian_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four random trials, then twelve Bayesian optimization trials guided by earlier AUCs."""
    search = Search(_materialize_split(spark, data_dir)).explore(4).refine(12)
    return write_table(search.table(), new_run_folder(spark, "trials"))


def cross_validated_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's out-of-fold probability and its fold's AUC."""
    scored_df = validation.cross_validate(
        read_labelled(spark, data_dir), SHALLOW_FOREST
    )
    return scored_df.select(ACCOUNT, LABEL, "fold", "probability", "fold_auc")


def out_of_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well a forest trained on data as of a quarter earlier ranks current accounts."""
    txn_log = read_log(spark, data_dir)
    labeler = Registry(spark, data_dir).current_labeler()
    return validation.backtest(
        txn_log, labeler, CUTOFFS[-4], CUTOFFS[-1], SHALLOW_FOREST
    )
