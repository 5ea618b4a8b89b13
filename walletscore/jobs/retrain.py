"""Monthly champion/challenger retraining. A new forest is promoted only if it wins."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.jobs.governance import COMPARISON_SCHEMA, compare_with_champion
from walletscore.jobs.train import TrainingConfig
from walletscore.models.forest import ForestParams
from walletscore.models.labeler import LABELER_SCHEMA, Labeler
from walletscore.operators.features import feature_snapshots
from walletscore.operators.labeling import (
    fit_labeler,
    refit_labeler,
    training_table,
    with_labels,
)
from walletscore.operators.splitting import CLASSES, class_sizes, with_split
from walletscore.operators.training import bundle_accounts, fit_forest
from walletscore.operators.validation import holdout_rows, train_rows
from walletscore.session import WaitForPrevious, run_pipelined
from walletscore.sources.batches import BatchTable
from walletscore.sources.registry import Registry
from walletscore.sources.snapshots import SnapshotTable
from walletscore.sources.storage import materialize, scratch_scope
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL

# Session config key and default. Each concurrent month holds a forest in memory and a
# train/holdout split in scratch storage.
MONTHS_AT_ONCE = ("spark.walletscore.maxMonthsAtOnce", "4")

_LEDGER_SCHEMA = (
    f"cutoff date, accounts bigint, {COMPARISON_SCHEMA}, serving_version bigint, run_id string, "
    f"labeler struct<{LABELER_SCHEMA}>"
)


def _ledger_key(cutoff: date) -> int:
    return int(cutoff.strftime("%Y%m%d"))


class RetrainingJob:
    """Retrain a registry's model on feature snapshots, tracking completed months in a ledger.

    Writing the ledger row commits a month. Before that, other jobs see at most a registered version
    that is not serving. The labeler, the run record and any promotion are written after the commit.
    All writes use the month's run id, so resuming after a failure at any point gives the same
    result as an uninterrupted run.

    A fit is a long chain of small jobs that leave most cores idle, and it needs only the labeler
    from the previous month. Months are therefore fitted concurrently, but compared with the
    champion and committed in order.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry_path: str,
        state_path: str,
        params: ForestParams = ForestParams(max_depth=10),
        seed: int = DEFAULT_SEED,
        design: TrainingConfig = TrainingConfig(),
    ):
        self._registry = Registry(spark, registry_path)
        self._state_path = state_path
        self._ledger = BatchTable(spark, f"{state_path}/ledger", _LEDGER_SCHEMA)
        self._params = params
        self._seed = seed
        self._design = design

    def run(self, log: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
        """Retrain at each cutoff after the last committed one, and return the full ledger."""
        last_committed = self._ledger.last_batch() or 0
        pending = sorted(
            {cutoff for cutoff in cutoffs if _ledger_key(cutoff) > last_committed}
        )
        if last_committed:
            self._carry_out(
                self._ledger.read([last_committed]).first().asDict(recursive=True)
            )
        self._snapshots(log, pending, self._design.window_days)
        spark = log.sparkSession
        run_pipelined(
            spark, self._months(log, pending), int(spark.conf.get(*MONTHS_AT_ONCE))
        )
        labelers = self._registry.table("labelers").select("run_id", "labeler_id")
        return (
            self._ledger.read()
            .join(labelers, "run_id", "left")
            .drop("run_id", "labeler")
        )

    @scratch_scope()
    def _snapshots(
        self, log: DataFrame, cutoffs: Sequence[date], days: int
    ) -> DataFrame:
        """Return feature snapshots for the cutoffs and window size, writing any missing ones."""
        table = SnapshotTable(log.sparkSession, f"{self._state_path}/snapshots-{days}d")
        if missing_cutoffs := sorted(set(cutoffs) - set(table.cutoffs())):
            table.write(feature_snapshots(log, missing_cutoffs, days))
        return table.read().filter(F.col("cutoff").isin(*cutoffs))

    def _labelers(
        self, accounts: DataFrame, current: Labeler | None
    ) -> Iterator[Labeler]:
        """Yield candidate labelers: the current one refitted on these accounts, then a new one.

        A labeler fitted on another portfolio may not transfer. For example, a new portfolio has no
        accounts that have been inactive for six months.
        """
        if current and len(current.centroids) == self._design.n_clusters:
            yield refit_labeler(accounts, current)[0]
        yield fit_labeler(accounts, self._design.n_clusters, self._seed)

    def _label(
        self, accounts: DataFrame, current: Labeler | None
    ) -> tuple[Labeler | None, int]:
        """Return the month's labeler and the number of usable accounts.

        The labeler is None if no candidate gives every class enough accounts to split.
        """
        if accounts.isEmpty():
            return None, 0
        for labeler in self._labelers(accounts, current):
            class_counts = class_sizes(training_table(with_labels(accounts, labeler)))
            if all(class_counts.get(label, 0) >= 2 for label in CLASSES):
                return labeler, sum(class_counts.values())
        return None, sum(class_counts.values())

    def _months(self, log: DataFrame, cutoffs: Sequence[date]) -> Iterator[Callable]:
        """Update the labeler at each cutoff and yield a task that retrains or skips that month."""
        current = next(reversed(self._registry.labelers()), None)
        for cutoff in cutoffs:
            accounts = self._snapshots(log, [cutoff], self._design.window_days)
            labeler, usable_count = self._label(accounts, current)
            run_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{self._state_path}/{cutoff}").hex
            entry = {"cutoff": cutoff, "run_id": run_id, "accounts": usable_count}
            if labeler is None:
                yield partial(self._skip, entry)
            else:
                current = labeler
                yield partial(self._retrain, log, accounts, labeler, entry)

    @scratch_scope()
    def _retrain(
        self,
        log: DataFrame,
        accounts: DataFrame,
        labeler: Labeler,
        entry: dict,
        wait_for_previous: WaitForPrevious,
    ) -> None:
        """Fit a challenger and compare it with the champion once the previous month has committed.

        The split hashes account ids with a fixed seed, so the holdout contains nearly the same
        accounts every month, and earlier champions were not trained on it either.
        """
        design, run_id = self._design, entry["run_id"]
        load_snapshot = partial(self._snapshots, log, [entry["cutoff"]])
        split = materialize(
            with_split(training_table(with_labels(accounts, labeler)), self._seed)
        )
        training = bundle_accounts(train_rows(split), bundling=design.bundling)
        fitted = fit_forest(training, self._params, self._seed)
        wait_for_previous()
        version = self._registry.register(
            fitted, design.window_days, design.n_clusters, run_id
        )

        def get_holdout(days: int) -> DataFrame:
            if days == design.window_days:
                return holdout_rows(split)
            return load_snapshot(days).join(
                holdout_rows(split).select(ACCOUNT, LABEL), ACCOUNT
            )

        comparison = compare_with_champion(get_holdout, self._registry, version)
        winner_key = (
            "challenger_version" if comparison["promote"] else "champion_version"
        )
        outcome = {
            "labeler": asdict(labeler),
            "serving_version": comparison[winner_key],
        }
        self._commit(entry | comparison | outcome)

    def _skip(self, entry: dict, wait_for_previous: WaitForPrevious) -> None:
        wait_for_previous()
        version = self._registry.champion_version()
        self._commit(
            entry | {"labeler": None, "promote": False, "serving_version": version}
        )

    def _commit(self, entry: dict) -> None:
        entry_df = create_literal_df(self._registry.spark, [entry], _LEDGER_SCHEMA)
        self._ledger.write(_ledger_key(entry["cutoff"]), entry_df)
        self._carry_out(entry)

    def _carry_out(self, entry: dict) -> None:
        """Publish a committed month to the registry. A rolled-back version is not re-promoted."""
        if entry["labeler"] is None:
            return
        registry = self._registry
        version = entry["challenger_version"]
        labeler = registry.save_labeler(Labeler(**entry["labeler"]), entry["run_id"])
        record = asdict(self._params) | {
            "model_version": version,
            "labeler_id": labeler.labeler_id,
            "window_days": self._design.window_days,
            "n_clusters": self._design.n_clusters,
            "n_rows": entry["n_rows"],
            "roc_auc": entry["challenger_auc"],
        }
        registry.record_run("retrain", record, entry["run_id"])
        if entry["promote"] and all(
            x.model_version != version for x in registry.alias_history()
        ):
            registry.set_alias(version)
