"""Hot key detection and skew-aware joins."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.session import get_parallelism

# Session config keys and defaults. They affect the query plan only, never the result.
MIN_HOT_ROWS = ("spark.walletscore.minHotKeyRows", "75000")
MAX_BROADCAST_ROWS = ("spark.walletscore.maxBroadcastRows", "1000000")

# Approximate number of rows that one task can sort in a few seconds.
ROWS_PER_TASK = 2_000_000

# Expected number of sampled rows for a key at the minimum hot key size.
_SAMPLED_ROWS_PER_HOT_KEY = 100

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class HotKeys:
    """The values of ``key`` that would overload a task, and their estimated total row count."""

    key: str
    values: tuple
    rows: int

    @property
    def matches(self) -> Column:
        """Whether a row's key is hot."""
        return F.col(self.key).isin(*self.values)

    def route(self, frame: DataFrame, ordinary: Transform, hot: Transform) -> DataFrame:
        """Transform hot and non-hot rows separately, then union them. Keys must be non-null."""
        if not self.values:
            return ordinary(frame)
        return ordinary(frame.filter(~self.matches)).unionByName(
            hot(frame.filter(self.matches))
        )


def find_hot_keys(frame: DataFrame, key: str) -> HotKeys:
    """Estimate which keys have more rows than the per-task average or ``ROWS_PER_TASK``.

    Returns at most two keys per task; any further key has under half the per-task average, so it
    cannot overload a task. The estimate scans one column and only affects partitioning.
    """
    spark = frame.sparkSession
    min_rows = int(spark.conf.get(*MIN_HOT_ROWS))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    n_tasks = get_parallelism(spark)
    sample_df = frame.select(key).dropna().sample(fraction, seed=0)
    candidates_df = (
        sample_df.rollup(key).count().filter(F.col("count") >= min_rows * fraction)
    )
    # The rollup's grand total has a null key and the highest count, so it sorts first.
    top_counts = candidates_df.orderBy(F.desc("count"), key).take(2 * n_tasks + 1)
    if not top_counts:
        return HotKeys(key, (), 0)
    threshold = min(top_counts[0]["count"] / n_tasks, ROWS_PER_TASK * fraction)
    hot_counts = {value: count for value, count in top_counts[1:] if count >= threshold}
    return HotKeys(key, tuple(hot_counts), round(sum(hot_counts.values()) / fraction))


def _broadcast_limit(frame: DataFrame) -> int:
    return int(frame.sparkSession.conf.get(*MAX_BROADCAST_ROWS))


def broadcast_if_small(frame: DataFrame, at_most_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``at_most_rows`` is within the limit."""
    return F.broadcast(frame) if at_most_rows <= _broadcast_limit(frame) else frame


def lookup_join(df: DataFrame, lookup_df: DataFrame, key: str, how: str) -> DataFrame:
    """Join a possibly skewed DataFrame to a narrow, materialized lookup table with unique keys.

    The lookup table is broadcast if its row count is within the limit. Otherwise non-hot keys use
    a shuffle join, while rows with a hot or null join key are broadcast-joined to the few lookup
    rows they need. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if lookup_df.count() <= _broadcast_limit(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    hot_keys = find_hot_keys(df, key)
    is_skewed = F.col(key).isNull() | hot_keys.matches
    unskewed_df = df.filter(~is_skewed).join(lookup_df, key, how)
    skewed_df = df.filter(is_skewed).join(
        F.broadcast(lookup_df.filter(hot_keys.matches)), key, how
    )
    return unskewed_df.unionByName(skewed_df)
