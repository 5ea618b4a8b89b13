"""Replay a stored table through a streaming job for backfills and restart testing."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletscore.operators.skew import ROWS_PER_TASK
from walletscore.session import SHUFFLE_PARTITIONS, override_conf
from walletscore.sources.storage import FileSystem, new_scratch_path, scratch_scope
from walletscore.streaming.inboxes import Inbox, parquet_inbox

N_BATCHES = 3

StartJob = Callable[[DataFrame], StreamingQuery]


class StreamReplay:
    """Splits a table into batches and delivers them unchanged to an inbox, one at a time."""

    def __init__(
        self,
        table: DataFrame,
        batch_expr: Column,
        inbox: Inbox | None = None,
        rows: int | None = None,
    ):
        spark = table.sparkSession
        inbox = inbox or parquet_inbox(table.schema)
        self._folder = new_scratch_path(spark)
        self._files = FileSystem(spark, self._folder)
        inbox.write(table.withColumn("batch", batch_expr), f"{self._folder}/held")
        self._files.make_folder(f"{self._folder}/inbox")
        self._stream = inbox.read(spark.readStream, f"{self._folder}/inbox")
        # Scale state partitions to the table: Spark never coalesces them, and each costs a commit.
        min_partitions = (table.count() if rows is None else rows) // ROWS_PER_TASK
        num_partitions = max(spark.sparkContext.defaultParallelism, min_partitions)
        self._settings = {SHUFFLE_PARTITIONS: str(num_partitions)}

    @contextmanager
    def running(self, start: StartJob) -> Iterator[Callable[[int], None]]:
        """Run a streaming job until the context exits.

        Yields a function that delivers one batch and blocks until it has been processed.
        """
        with override_conf(self._stream.sparkSession, self._settings):
            query = start(self._stream)

        def deliver_batch(batch_id: int) -> None:
            staged_path = f"{self._folder}/held/batch={batch_id}"
            if self._files.exists(staged_path):
                self._files.move(staged_path, f"{self._folder}/inbox/{batch_id}")
            query.processAllAvailable()

        try:
            yield deliver_batch
        finally:
            query.stop()


@scratch_scope()
def replay_with_restart(
    table: DataFrame,
    arrival: str,
    start: StartJob,
    batches: int = N_BATCHES,
    inbox: Inbox | None = None,
) -> None:
    """Replay a table in equal ``arrival`` intervals, restarting the job before the last batch."""
    arrival_micros = F.unix_micros(arrival)
    bounds = (F.zeroifnull(agg_fn(arrival_micros)) for agg_fn in (F.min, F.max))
    first, last, row_count = table.agg(*bounds, F.count("*")).first()
    batch_expr = F.expr(
        f"(unix_micros({arrival}) - {first}L) DIV {(last - first) // batches + 1}L"
    )
    replay = StreamReplay(table, batch_expr, inbox, row_count)
    with replay.running(start) as deliver_batch:
        for batch_id in range(batches - 1):
            deliver_batch(batch_id)
    with replay.running(start) as deliver_batch:
        deliver_batch(batches - 1)
