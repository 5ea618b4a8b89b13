"""Random forest hyperparameter search that maximizes holdout AUC."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.models.forest import FittedForest, Forest, ForestParams
from walletscore.models.search_space import suggest_params, sample_random_params
from walletscore.operators.evaluation import exact_auc
from walletscore.operators.scoring import score_with_each_forest
from walletscore.operators.training import BundlingParams, bundle_accounts, fit_forest
from walletscore.operators.validation import holdout_rows, train_rows
from walletscore.session import run_concurrently
from walletscore.vocabulary import DEFAULT_SEED

N_TRIALS = 5
TRIAL_SCHEMA = (
    "trial int, n_estimators int, max_depth int, min_samples_leaf int, "
    "chosen_after int, roc_auc double, is_best boolean"
)


@dataclass(frozen=True, eq=False)
class Trial:
    """One search trial. ``chosen_after`` counts the prior trials used to choose its parameters."""

    number: int
    params: ForestParams
    chosen_after: int
    forest: Forest
    roc_auc: float | None


class Search:
    """Hyperparameter search on a materialized split. All trials share one bundled training set."""

    def __init__(
        self,
        split_df: DataFrame,
        seed: int = DEFAULT_SEED,
        bundling: BundlingParams = BundlingParams(),
    ):
        self.trials: list[Trial] = []
        self._split = split_df
        self._seed = seed
        self._training = bundle_accounts(train_rows(split_df), bundling=bundling)

    def _fit(self, params: ForestParams) -> FittedForest:
        return fit_forest(self._training, params, self._seed, groves=1)

    def _run(self, candidates: Sequence[ForestParams], chosen_after: int) -> None:
        """Fit the candidates concurrently, then compute all their holdout AUCs together."""
        jobs = [partial(self._fit, params) for params in candidates]
        models = dict(
            enumerate(
                run_concurrently(self._split.sparkSession, jobs), len(self.trials)
            )
        )
        forests = {trial_no: model.forest for trial_no, model in models.items()}
        scored_df = score_with_each_forest(holdout_rows(self._split), forests, "trial")
        aucs = dict(
            exact_auc(scored_df, ["trial"]).select("trial", "roc_auc").collect()
        )
        self.trials += [
            Trial(
                trial_no, model.params, chosen_after, model.forest, aucs.get(trial_no)
            )
            for trial_no, model in models.items()
        ]

    def explore(self, n_trials: int = N_TRIALS) -> "Search":
        """Run trials with randomly sampled hyperparameters."""
        self._run(
            sample_random_params(n_trials, self._seed + len(self.trials)),
            chosen_after=0,
        )
        return self

    def refine(self, n_trials: int, batch_size: int = 3) -> "Search":
        """Run more trials in batches, choosing hyperparameters based on all previous AUCs."""
        for n_done in range(0, n_trials, batch_size):
            results = {trial.params: trial.roc_auc or 0.0 for trial in self.trials}
            self._run(
                suggest_params(results, min(batch_size, n_trials - n_done)),
                len(self.trials),
            )
        return self

    @property
    def best(self) -> Trial:
        """The trial with the highest AUC. Ties go to the earliest trial."""
        return max(self.trials, key=lambda trial: trial.roc_auc or 0.0)

    def refit_best(self) -> FittedForest:
        """Refit the best trial on the training set, reusing the seed to reproduce its AUC."""
        return self._fit(self.best.params)

    def table(self) -> DataFrame:
        """Return a summary DataFrame with one row per trial."""
        rows = [
            asdict(trial.params)
            | {"trial": trial.number, "chosen_after": trial.chosen_after}
            | {"roc_auc": trial.roc_auc, "is_best": trial is self.best}
            for trial in self.trials
        ]
        return create_literal_df(self._split.sparkSession, rows, TRIAL_SCHEMA)

    def predictions(self) -> DataFrame:
        """Return each input row once per trial, with its summary. Only test rows are scored."""
        forests = {trial.number: trial.forest for trial in self.trials}
        test_df = score_with_each_forest(holdout_rows(self._split), forests, "trial")
        train_df = train_rows(self._split).withColumn(
            "trial", F.explode(F.lit(list(forests)))
        )
        combined_df = test_df.unionByName(train_df, allowMissingColumns=True)
        trials_df = F.broadcast(self.table())
        return combined_df.withColumn("trial", F.expr("int(trial)")).join(
            trials_df, "trial"
        )
