"""Tables with idempotent batch writes.

Each write attempt uses its own directory and is committed by adding a marker file. Failed attempts
are ignored without any rename or delete, which also suits object stores.
Each table expects one writer at a time.
"""

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from walletscore.functions.constants import create_literal_df
from walletscore.sources.storage import FileSystem

_MARKER = "_COMMITTED"
_COMMITTED_ATTEMPT = re.compile(rf"(.*/batch-(\d+)/[^/]+)/{_MARKER}")


class BatchTable:
    """An append-only table in which each numbered batch is committed at most once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._format = file_format
        self._options = dict(options or {})
        self._files = FileSystem(spark, path)

    def _folders(self, batch_id: int | str = "*") -> dict[int, str]:
        markers = self._files.glob(f"{self.path}/batch-{batch_id}/*/{_MARKER}")
        return {
            int(match[2]): match[1]
            for match in map(_COMMITTED_ATTEMPT.fullmatch, markers)
        }

    def batch_numbers(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(self._folders())

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return bool(self._folders(batch_id))

    def folder_of(self, batch_id: int) -> str:
        """Return the directory of a committed batch."""
        return self._folders(batch_id)[batch_id]

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, if any, without scanning earlier batches."""
        batch_ids = (
            int(path.rpartition("-")[2])
            for path in self._files.glob(f"{self.path}/batch-*")
        )
        return next(filter(self.has, sorted(batch_ids, reverse=True)), None)

    @contextmanager
    def attempt(self, batch_id: int) -> Iterator[str]:
        """Yield a new attempt directory and commit it if the block exits without an error."""
        attempt_dir = f"{self.path}/batch-{batch_id}/attempt-{uuid.uuid4().hex}"
        yield attempt_dir
        self._files.touch(f"{attempt_dir}/{_MARKER}")

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch unless it is already committed."""
        if not self.has(batch_id):
            with self.attempt(batch_id) as attempt_dir:
                df.write.format(self._format).options(**self._options).save(attempt_dir)

    def publish(self, batch_id: int, target_dir: str) -> None:
        """Move a committed batch's uniquely named files to a directory shared with other writers.

        Each file is in either the source or the target, so a retry moves only the remaining files.
        """
        self._files.make_folder(target_dir)
        for file in self._files.glob(f"{self.folder_of(batch_id)}/part-*"):
            self._files.move(file, f"{target_dir}/{file.rpartition('/')[2]}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        if batch_ids is None:
            paths = list(self._folders().values())
        else:
            paths = list(map(self.folder_of, batch_ids))
        if not paths:
            return create_literal_df(self.spark, [], self.schema)
        reader = self.spark.read.format(self._format).schema(self.schema)
        return reader.options(**self._options).load(paths)
