"""A ``foreachBatch`` sink for idempotent batch writers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from walletscore.session import override_conf

# There is no watermark, so state retains an entry for every key. RocksDB keeps it off the heap.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchWriter = Callable[[int, DataFrame], None]


def start_foreach_batch(
    stream: DataFrame,
    write_fn: BatchWriter,
    output_path: str,
    is_committed: Callable[[int], bool] | None = None,
) -> StreamingQuery:
    """Start a query that calls ``write_fn(batch_id, batch_df)`` with new and updated rows.

    After a crash Spark replays the last batch with the same ID, so ``write_fn`` must skip data it
    has already written. Stateful streams must also pass ``is_committed`` to identify those batches.
    State only advances when a batch is consumed, so they are run through a no-op sink.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_committed and is_committed(batch_id):
            batch_df.write.format("noop").mode("append").save()
        write_fn(batch_id, batch_df)

    spark = stream.sparkSession
    settings = {
        name: spark.conf.get(name, default)
        for name, default in STATE_STORE_DEFAULTS.items()
    }
    writer = stream.writeStream.outputMode("update").foreachBatch(write_batch)
    with override_conf(spark, settings):
        return writer.option("checkpointLocation", f"{output_path}/checkpoint").start()
