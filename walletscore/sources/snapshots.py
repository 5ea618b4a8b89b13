"""Account feature snapshots, partitioned by cutoff date."""

import re
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.sources.storage import FileSystem

SNAPSHOT_SCHEMA = (
    "account_id bigint, cutoff date, txn_count bigint, amount_sum double, amount_mean double, "
    "avg_momentum double, max_velocity bigint, recency_days bigint"
)

_REVISION_FOLDER = re.compile(r".*/cutoff=([^/]+)/revision=(\d+)")


class SnapshotTable:
    """Snapshot table partitioned as ``cutoff=DATE/revision=N``.

    Rewriting a cutoff adds a revision that supersedes earlier ones and leaves other cutoffs
    unchanged. Superseded revisions are retained because past models were trained on them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystem(spark, path)

    def _revisions(self) -> list[tuple[int, date, str]]:
        folders = self._files.glob(f"{self.path}/cutoff=*/revision=*")
        matches = map(_REVISION_FOLDER.fullmatch, folders)
        return sorted(
            (int(match[2]), date.fromisoformat(match[1]), match[0]) for match in matches
        )

    def _committed(self) -> set[int]:
        markers = self._files.glob(f"{self.path}/_COMMITTED-*")
        return {int(marker.rpartition("-")[2]) for marker in markers}

    def _current_folders(self) -> dict[date, str]:
        committed = self._committed()
        return {
            cutoff: folder
            for rev, cutoff, folder in self._revisions()
            if rev in committed
        }

    def cutoffs(self) -> list[date]:
        """Return the stored cutoff dates in ascending order."""
        return sorted(self._current_folders())

    def write(self, snapshots_df: DataFrame) -> None:
        """Commit a new revision for each cutoff in the DataFrame, superseding earlier revisions."""
        used_revisions = self._committed() | {rev for rev, _, _ in self._revisions()}
        revision = max(used_revisions, default=0) + 1
        writer = snapshots_df.withColumn("revision", F.lit(revision)).write.mode(
            "append"
        )
        writer.partitionBy("cutoff", "revision").parquet(self.path)
        self._files.touch(f"{self.path}/_COMMITTED-{revision}")

    def read(self) -> DataFrame:
        """Read the latest revision of every cutoff. Filters on ``cutoff`` prune partitions."""
        empty_df = create_literal_df(self.spark, [], SNAPSHOT_SCHEMA)
        folders = self._current_folders().values()
        if not folders:
            return empty_df
        reader = self.spark.read.schema(SNAPSHOT_SCHEMA).option("basePath", self.path)
        return reader.parquet(*folders).select(*empty_df.columns)
