"""Model validation: holdout evaluation, cross-validation and backtesting."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.numeric import all_finite
from walletscore.models.forest import Forest, ForestParams
from walletscore.models.labeler import Labeler
from walletscore.operators.evaluation import exact_auc
from walletscore.operators.features import feature_snapshots
from walletscore.operators.labeling import with_labels
from walletscore.operators.scoring import score_with_matching_forest, with_probability
from walletscore.operators.splitting import with_folds
from walletscore.operators.training import bundle_accounts, fit_forest
from walletscore.session import run_concurrently
from walletscore.sources.storage import materialize
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL, PREDICTORS, RFM

N_FOLDS = 5


def train_rows(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a train/test split."""
    return split_df.filter("split = 'train'")


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a train/test split."""
    return split_df.filter("split = 'test'")


def fit_and_score(
    split_df: DataFrame, params: ForestParams, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Fit on a materialized split's training rows; add ``probability`` and holdout ``roc_auc``."""
    model = fit_forest(bundle_accounts(train_rows(split_df)), params, seed)
    scored_df = with_probability(split_df, model.forest)
    auc = exact_auc(holdout_rows(scored_df)).select("roc_auc").scalar()
    return scored_df.withColumn("roc_auc", auc)


def cross_validate(
    df: DataFrame,
    params: ForestParams,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add each row's ``fold``, out-of-fold ``probability`` and ``fold_auc``.

    Bin edges and class weights are also computed from the training folds only.
    """
    folds_df = materialize(with_folds(df, n_folds, seed))

    def fit_excluding_fold(fold: int) -> Forest:
        train_set = bundle_accounts(folds_df.filter(f"fold != {fold}"))
        return fit_forest(train_set, params, seed, groves=1).forest

    jobs = [partial(fit_excluding_fold, fold) for fold in range(n_folds)]
    forests = dict(enumerate(run_concurrently(df.sparkSession, jobs)))
    scored_df = score_with_matching_forest(folds_df, forests, "fold")
    fold_auc_df = exact_auc(scored_df, ["fold"]).selectExpr(
        "fold", "roc_auc AS fold_auc"
    )
    return scored_df.join(F.broadcast(fold_auc_df), "fold")


def backtest(
    log_df: DataFrame,
    labeler: Labeler,
    train_cutoff: date,
    test_cutoff: date,
    params: ForestParams,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit on the feature snapshot at ``train_cutoff`` and score the one at ``test_cutoff``."""
    snapshots_df = feature_snapshots(log_df, [train_cutoff, test_cutoff]).filter(
        all_finite(PREDICTORS)
    )
    labelled_df = materialize(with_labels(snapshots_df, labeler).drop(*RFM, "cluster"))
    train_df, test_df = (
        labelled_df.filter(f"cutoff = DATE '{day.isoformat()}'")
        for day in (train_cutoff, test_cutoff)
    )
    scored_df = with_probability(
        test_df, fit_forest(bundle_accounts(train_df), params, seed).forest
    )
    auc = exact_auc(scored_df).select("roc_auc").scalar()
    train_labels_df = train_df.selectExpr(ACCOUNT, f"{LABEL} AS earlier_label")
    return scored_df.join(train_labels_df, ACCOUNT, "left").select(
        ACCOUNT, LABEL, "earlier_label", "probability", auc.alias("roc_auc")
    )
