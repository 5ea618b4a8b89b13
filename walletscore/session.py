"""SparkSession setup and helpers for concurrency, configuration and caching."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")
WaitForPrevious = Callable[[], None]

MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.ui.enabled": "false",
    # Unlike Spark's default INT96 encoding, this lets predicate pushdown skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs and streams reuse more distinct plans than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The library's results do not depend on these defaults."""
    options = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("walletscore").config(map=options).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for a shuffle stage in this session."""
    return max(
        int(spark.conf.get(SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        wrapped_actions = map(inheritable_thread_target(spark), actions)
        futures = [
            pool.submit(copy_context().run, action) for action in wrapped_actions
        ]
        return [future.result() for future in futures]


def run_pipelined(
    spark: SparkSession,
    steps: Iterable[Callable[[WaitForPrevious], None]],
    at_once: int,
) -> None:
    """Run up to ``at_once`` steps concurrently when only their final phases must run in order.

    Each step receives a callback that blocks until the previous step ends and raises if it failed.
    """
    futures = deque()
    with ThreadPoolExecutor(at_once) as pool:
        for step in map(inheritable_thread_target(spark), steps):
            wait_for_previous = futures[-1].result if futures else lambda: None
            while futures and (len(futures) == at_once or futures[0].done()):
                futures.popleft().result()
            futures.append(pool.submit(copy_context().run, step, wait_for_previous))
        for future in futures:
            future.result()


@contextmanager
def override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the block keep the overrides."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a block. Lineage is preserved, so lost partitions are recomputed.

    Let the first action finish before starting others, or each will recompute the DataFrame.
    """
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
