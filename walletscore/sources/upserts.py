"""Merge-on-read tables for streaming upserts whose cost scales with batch size, not table size.

Rows are partitioned, for example by time period or key bucket. Each batch appends its changes to
the affected partitions and compacts a partition only when it has too many directories. It then
writes an index of active directories, so reads scan only those of the requested partitions.
"""

import json
from collections.abc import Iterable
from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.sources.batches import BatchTable
from walletscore.sources.storage import FileSystem

BATCH_NO = "batch_no"

_DEFAULT_PARTITION = "0"
_INDEX = "_INDEX"
_CORES_PER_BUCKET = 2


def get_or_init_bucket_count(spark: SparkSession, path: str) -> int:
    """Return a store's bucket count, derived from cluster size and persisted on the first run."""
    fs = FileSystem(spark, path)
    metadata_path = f"{path}/_BUCKETS"
    if not fs.exists(metadata_path):
        num_buckets = ceil(spark.sparkContext.defaultParallelism / _CORES_PER_BUCKET)
        fs.write_text(metadata_path, str(num_buckets))
    return int(fs.read_text(metadata_path))


def build_bucket_expr(spark: SparkSession, path: str, key: str) -> str:
    """Build a SQL expression that hashes a key to one of the store's buckets."""
    return f"pmod(xxhash64({key}), {get_or_init_bucket_count(spark, path)})"


class UpsertTable:
    """A table that returns each key's rows from its latest batch. Append-only without a key.

    ``part`` is the SQL partition expression. Its value may contain only letters, digits, ``-`` and
    ``_``, and must never change for a key. Directories no longer in the index can be expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *key: str,
        part: str = _DEFAULT_PARTITION,
        max_folders: int = 8,
    ):
        self._batches = BatchTable(spark, path, f"{schema}, {BATCH_NO} bigint")
        self._files = FileSystem(spark, path)
        self._key = list(key)
        self._part = f"string({part})"
        self._max_folders = max_folders

    def has(self, batch_no: int) -> bool:
        """Return whether the batch has been committed."""
        return self._batches.has(batch_no)

    def _index(self, batch_no: int | None) -> dict[str, list[str]]:
        """Return each partition's directories as of a batch, relative to the table root."""
        if batch_no is None:
            return {}
        index = json.loads(
            self._files.read_text(f"{self._batches.folder_of(batch_no)}/{_INDEX}")
        )
        if index["part"] != self._part:
            raise ValueError(
                f"{self._batches.path} is laid out by another rule: {index['part']}"
            )
        return index["folders"]

    def _load(self, paths: list[str]) -> DataFrame:
        spark = self._batches.spark
        schema = self._batches.schema
        if not paths:
            return create_literal_df(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _stored(self, parts: list[list[str]], keys: DataFrame | None) -> DataFrame:
        df = self._load(
            [f"{self._batches.path}/{path}" for paths in parts for path in paths]
        )
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi").select(df.columns)
        return df

    def _current(
        self, parts: list[list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        df = self._stored(parts, keys)
        if not self._key or all(len(paths) < 2 for paths in parts):
            return df
        latest_batch = F.max(BATCH_NO).over(Window.partitionBy(self._key))
        return (
            df.withColumn("newest", latest_batch)
            .filter(f"{BATCH_NO} = newest")
            .drop("newest")
        )

    def _write_parts(
        self, df: DataFrame, folder: str, gather: bool = True
    ) -> dict[str, str]:
        partitioned_df = df.withColumn("part", F.expr(self._part))
        if gather:
            # Rebalance to avoid small files while splitting partitions too large for one task.
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.partitionBy("part").parquet(folder)
        relative_path = folder.removeprefix(f"{self._batches.path}/")
        parts = (
            path.rpartition("=")[2] for path in self._files.glob(f"{folder}/part=*")
        )
        return {part: f"{relative_path}/part={part}" for part in parts}

    def upsert(self, batch_no: int, df: DataFrame, gather: bool = True) -> None:
        """Insert or replace rows, skipping batches that are already committed.

        With ``gather=False`` the input is not shuffled, and each task writes one file per
        partition. This suits bulk loads into a small number of partitions.
        """
        if self.has(batch_no):
            return
        last_batch = self._batches.last_batch()
        if last_batch is not None and batch_no < last_batch:
            raise ValueError(
                f"batch {batch_no} comes after batch {last_batch} was applied"
            )
        index = self._index(last_batch)
        with self._batches.attempt(batch_no) as folder:
            changes_df = df.withColumn(BATCH_NO, F.lit(batch_no).cast("bigint"))
            for part, path in self._write_parts(
                changes_df, f"{folder}/changes", gather
            ).items():
                index.setdefault(part, []).append(path)
            if to_compact := [
                paths for paths in index.values() if len(paths) > self._max_folders
            ]:
                compacted = self._write_parts(
                    self._current(to_compact), f"{folder}/merged"
                )
                index |= {
                    part: [compacted_path] for part, compacted_path in compacted.items()
                }
            index_json = json.dumps({"part": self._part, "folders": index})
            self._files.write_text(f"{folder}/{_INDEX}", index_json)

    def changes(self, batch_no: int) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return self._load([f"{self._batches.folder_of(batch_no)}/changes"])

    def parts_of(self, df: DataFrame) -> list[str]:
        """Collect the rows' distinct partition values. The partitioning bounds the result size."""
        return [part for (part,) in df.selectExpr(self._part).distinct().collect()]

    def versions(self, keys: DataFrame) -> DataFrame:
        """Like ``read``, but may include superseded rows, which callers resolve by ``batch_no``."""
        index = self._index(self._batches.last_batch())
        return self._stored(
            [index[part] for part in self.parts_of(keys) if part in index], keys
        )

    def read(
        self, keys: DataFrame | None = None, parts: Iterable[str] | None = None
    ) -> DataFrame:
        """Read the current rows with their ``batch_no``, optionally filtered by key or partition.

        ``keys`` only needs to contain the key columns that determine a row's partition.
        """
        index = self._index(self._batches.last_batch())
        if parts is None:
            parts = index if keys is None or not index else self.parts_of(keys)
        return self._current([index[part] for part in parts if part in index], keys)
