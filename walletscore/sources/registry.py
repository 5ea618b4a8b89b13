"""Model registry backed by five append-only tables in one directory.

``model_versions`` and ``forest_trees`` store the forests, ``model_aliases`` the history of aliases
such as ``champion``, ``labelers`` the clustering models for the proxy label, and ``runs`` the
parameters and holdout AUC of every training and evaluation. Concurrent writers are not supported.

Writes with a ``run_id`` are idempotent per run, so a resumed job can safely retry them.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import asdict, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletscore.functions.constants import create_literal_df
from walletscore.functions.temporal import instant
from walletscore.models.forest import FittedForest, Forest, collect_nodes
from walletscore.models.labeler import Labeler
from walletscore.session import run_concurrently
from walletscore.sources.storage import (
    FileSystem,
    append_table,
    materialize,
    write_table,
)
from walletscore.sources.tables import SCHEMAS, read_table, table_path
from walletscore.vocabulary import WINDOW_DAYS

CHAMPION = "champion"
TABLES = ("model_versions", "forest_trees", "model_aliases", "labelers", "runs")

# Versions, aliases and labelers are collected to the driver. Each gains one row per training run.
MAX_ENTRIES = 100_000

# Maximum forests in memory for a multi-version report, which scans its input once per batch.
MAX_CONCURRENT_FORESTS_CONF = ("spark.walletscore.maxForestsAtOnce", "8")


class MissingModelError(LookupError):
    """Raised when the requested model, alias or version is not in the registry."""


def _collect_entries(df: DataFrame) -> list[Row]:
    entries = df.coalesce(1).take(MAX_ENTRIES + 1)
    if len(entries) > MAX_ENTRIES:
        raise ValueError(f"a registry table holds more than {MAX_ENTRIES} entries")
    return entries


class Registry:
    """Stores forests and labelers, and resolves aliases to forests."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def _holds(self, name: str) -> bool:
        return self._files.exists(table_path(self.path, name))

    def table(self, name: str) -> DataFrame:
        """Read a registry table's current contents, or an empty DataFrame if it does not exist."""
        if not self._holds(name):
            return create_literal_df(self.spark, [], SCHEMAS[name])
        return read_table(self.spark, self.path, name)

    def _append(self, name: str, df: DataFrame) -> None:
        append_table(
            df.to(StructType.fromDDL(SCHEMAS[name])), table_path(self.path, name)
        )

    def _highest(
        self, name: str, column: str, run_id: str | None = None
    ) -> tuple[int, int | None]:
        """Return a column's overall maximum (0 if empty) and its maximum for ``run_id``, if any."""
        run_max = (
            F.max(F.when(F.col("run_id") == run_id, F.col(column)))
            if run_id
            else F.lit(None)
        )
        return (
            self.table(name)
            .coalesce(1)
            .agg(F.zeroifnull(F.max(column)), run_max)
            .first()
        )

    def copy_to(self, path: str, tables: Iterable[str] = TABLES) -> "Registry":
        """Copy the registry, or a subset of its tables, to a new directory."""
        copy_tasks = [
            partial(write_table, self.table(name), table_path(path, name))
            for name in tables
            if self._holds(name)
        ]
        run_concurrently(self.spark, copy_tasks)
        return Registry(self.spark, path)

    def newest_version(self) -> int:
        """Return the latest registered version."""
        versions = _collect_entries(
            self.table("model_versions").select("model_version")
        )
        if not versions:
            raise MissingModelError(f"no forest is registered in {self.path}")
        return max(versions).model_version

    def widths(self) -> dict[int, int]:
        """Map each version to its training window in days, defaulting to ``WINDOW_DAYS``."""
        windows_df = (
            self.table("model_versions").select("model_version", "window_days").dropna()
        )
        return defaultdict(lambda: WINDOW_DAYS, _collect_entries(windows_df))

    def _ascending(self, versions: Iterable[int] | None) -> list[int]:
        if versions is None:
            versions_df = self.table("forest_trees").select("model_version").distinct()
            versions = (version for (version,) in _collect_entries(versions_df))
        return sorted(set(versions))

    def load_forests(self, versions: Iterable[int] | None = None) -> dict[int, Forest]:
        """Load the forests for the given versions (all by default) in ascending version order."""
        ordered = self._ascending(versions)
        load_tasks = [partial(self.load_forest, version) for version in ordered]
        return dict(zip(ordered, run_concurrently(self.spark, load_tasks), strict=True))

    def report_on(
        self,
        build_report: Callable[[dict[int, Forest]], DataFrame],
        versions: Iterable[int] | None = None,
    ) -> DataFrame:
        """Apply ``build_report`` to batches of forests from ``load_forests`` and union the results.

        Each batch's result is materialized before the next is loaded, so memory use does not grow
        with the registry. If there are no versions, the function is called once with no forests.
        """
        ordered = self._ascending(versions)
        size = int(self.spark.conf.get(*MAX_CONCURRENT_FORESTS_CONF))
        *earlier, last = [
            ordered[i : i + size] for i in range(0, len(ordered), size)
        ] or [[]]
        report_dfs = [
            materialize(build_report(self.load_forests(batch))) for batch in earlier
        ]
        return reduce(
            DataFrame.union, [*report_dfs, build_report(self.load_forests(last))]
        )

    def load_forest(self, version: int) -> Forest:
        """Load the forest for a version."""
        trees_df = self.table("forest_trees").filter(F.col("model_version") == version)
        nodes = collect_nodes(trees_df.withColumnRenamed("tree_id", "tree_no"))
        if not nodes.num_rows:
            raise MissingModelError(f"version {version} is not stored in {self.path}")
        return Forest.from_nodes(nodes)

    def trees_of(self, version: int) -> DataFrame:
        """Return a version's stored trees with a zero-based ``tree_no``."""
        tree_no = "row_number() OVER (PARTITION BY model_version ORDER BY tree_id) - 1 AS tree_no"
        trees_df = self.table("forest_trees").filter(F.col("model_version") == version)
        return trees_df.selectExpr(tree_no, "model_version", "nodes", "predictors")

    def load_champion(self) -> tuple[int, Forest]:
        """Return the champion (serving) version and its forest."""
        version = self.resolve(CHAMPION).model_version
        return version, self.load_forest(version)

    def register(
        self,
        fitted: FittedForest,
        window_days: int | None = None,
        n_clusters: int | None = None,
        run_id: str | None = None,
    ) -> int:
        """Register a forest, with its parameters and predictor order, as the next version.

        The version row is written last, after verifying that the reloaded trees score the same as
        the fitted ones. Orphaned trees cannot be aliased, and their version number stays reserved.
        """
        lookups = [
            partial(self._highest, "model_versions", "model_version", run_id),
            partial(self._highest, "forest_trees", "model_version", run_id),
            partial(self._highest, "forest_trees", "tree_id"),
            partial(self.spark.createDataFrame, fitted.trees()),
        ]
        (max_registered, registered), (max_staged, staged), (max_id, _), trees = (
            run_concurrently(self.spark, lookups)
        )
        if registered:
            return registered
        version = staged or max(max_registered, max_staged) + 1
        if not staged:
            id_columns = {"model_version": F.lit(version), "run_id": F.lit(run_id)}
            id_columns["tree_id"] = F.expr(f"tree_no + {max_id + 1}L")
            self._append("forest_trees", trees.withColumns(id_columns))
        if not self.load_forest(version).scores_like(fitted.forest):
            raise OSError(
                f"the trees of version {version} did not survive storage in {self.path}"
            )
        entry = asdict(fitted.params) | {"model_version": version, "run_id": run_id}
        entry |= {"window_days": window_days, "n_clusters": n_clusters}
        self._append_entry("model_versions", entry, "created_at")
        return version

    def _append_entry(
        self, name: str, entry: dict, ts_col: str, at: datetime | None = None
    ) -> None:
        df = create_literal_df(self.spark, [entry], SCHEMAS[name])
        self._append(
            name, df.withColumn(ts_col, instant(at) if at else F.current_timestamp())
        )

    def alias_history(self, alias: str = CHAMPION) -> list[Row]:
        """Return an alias's assignments as ``seq, model_version, set_at_micros``, latest first."""
        df = self.table("model_aliases").filter(F.col("alias_name") == alias)
        history_df = df.selectExpr(
            "seq", "model_version", "unix_micros(set_at) AS set_at_micros"
        )
        return sorted(_collect_entries(history_df), reverse=True)

    def resolve(self, alias: str = CHAMPION) -> Row:
        """Return the current assignment of an alias."""
        history = self.alias_history(alias)
        if not history:
            raise MissingModelError(
                f"no version has the alias {alias!r} in {self.path}"
            )
        return history[0]

    def champion_version(self) -> int | None:
        """Return the champion version, or None before the first promotion."""
        return next(
            (entry.model_version for entry in self.alias_history(CHAMPION)), None
        )

    def set_alias(
        self, version: int, alias: str = CHAMPION, at: datetime | None = None
    ) -> None:
        """Point an alias at a registered version as of ``at`` (default now), preserving history."""
        if (
            self.table("model_versions")
            .filter(F.col("model_version") == version)
            .isEmpty()
        ):
            raise MissingModelError(
                f"version {version} is not registered in {self.path}"
            )
        last_seq, _ = self._highest("model_aliases", "seq")
        entry = {"seq": last_seq + 1, "alias_name": alias, "model_version": version}
        self._append_entry("model_aliases", entry, "set_at", at)

    def labelers(self) -> list[Labeler]:
        """Return all stored labelers, oldest first."""
        entries = sorted(
            _collect_entries(self.table("labelers").drop("fitted_at", "run_id"))
        )
        return [Labeler(**entry.asDict()) for entry in entries]

    def current_labeler(self) -> Labeler:
        """Return the labeler with the highest id."""
        labelers = self.labelers()
        if not labelers:
            raise MissingModelError(f"no labeler is stored in {self.path}")
        return labelers[-1]

    def save_labeler(self, labeler: Labeler, run_id: str | None = None) -> Labeler:
        """Store a labeler as the current one, and return it with its new id."""
        last_id, existing_id = self._highest("labelers", "labeler_id", run_id)
        saved_labeler = replace(labeler, labeler_id=existing_id or last_id + 1)
        if not existing_id:
            self._append_entry(
                "labelers", asdict(saved_labeler) | {"run_id": run_id}, "fitted_at"
            )
        return saved_labeler

    def records_of(self, run_id: str) -> DataFrame:
        """Return the ``runs`` records for a run id."""
        return self.table("runs").filter(F.col("run_id") == run_id)

    def record_run(
        self, job: str, records: DataFrame | dict, run_id: str | None = None
    ) -> DataFrame:
        """Append records to ``runs``, under a new run id by default, and return the stored rows."""
        if isinstance(records, dict):
            records = create_literal_df(self.spark, [records], SCHEMAS["runs"])
        if run_id is None or self.records_of(run_id).isEmpty():
            run_id = run_id or uuid.uuid4().hex
            metadata_columns = {
                "run_id": F.lit(run_id),
                "job": F.lit(job),
                "recorded_at": F.now(),
            }
            self._append("runs", records.withColumns(metadata_columns))
        return self.records_of(run_id)
