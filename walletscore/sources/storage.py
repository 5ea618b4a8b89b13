"""Directory and Parquet table utilities for the cluster's shared file system.

Writes never overwrite: they create a table at a new path or append to one. Deletes are limited to
the uniquely named scratch directories created by the same application.
"""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from walletscore.session import run_concurrently

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class FileSystem:
    """Hadoop FileSystem wrapper for operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match a glob pattern."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return sorted(status.getPath().toString() for status in matches)

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, failing if it exists."""
        with closing(self._fs.create(self._path(path), False)) as file:
            file.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as file:
            return file.readAllBytes().decode()

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self.write_text(path, "")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot move {source} to {target}")

    def new_scratch_folder(self, parent: str) -> str:
        """Create a unique directory, deleted on ``scratch_scope`` exit or else application exit."""
        path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(path)
        if scope := _SCRATCH_SCOPE.get():
            scope.callback(self._fs.delete, self._path(path), True)
        else:
            self._fs.deleteOnExit(self._path(path))
        return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so streaming jobs do not accumulate them."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """The library's place under ``spark.checkpoint.dir``, which every executor can reach."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="walletscore-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/walletscore"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for a run under the shared directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads from it."""
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write new tables concurrently to ``folder/name`` and return DataFrames that read them."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_tasks), strict=True))


def append_table(frame: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if it does not exist."""
    frame.write.mode("append").parquet(path)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path in the shared directory, deleted by application exit."""
    root = get_shared_folder(spark)
    return f"{FileSystem(spark, root).new_scratch_folder(root)}/data"


def materialize(frame: DataFrame) -> DataFrame:
    """Write a DataFrame to temporary Parquet to truncate its lineage and survive executor loss.

    Unlike an RDD checkpoint, the result is columnar, so later scans benefit from column pruning.
    """
    return write_table(frame, new_scratch_path(frame.sparkSession))
