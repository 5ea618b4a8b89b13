"""Trailing time windows over each account's transactions.

A row's window covers its account's rows in ``(ts - width, ts]``, up to and including the current
row when ordered by ``ts``, ``transaction_id`` and ``amount``, nulls last. It excludes rows exactly
one width old, and rows with the same timestamp that sort later.

Spark would recompute a sliding frame for every row. Sums are computed as differences of running
totals instead, which takes linear time and is exact for decimal amounts.

An account too large for one task is split into buckets (``_lane``) by phase: the timestamp modulo
the window width. Both ends of a window have the same phase, so they fall in the row's own bucket,
whose contribution can be computed locally. From every other bucket the window covers only whole
cells, where a cell is one bucket's rows in one period. The cell totals form a small lookup table.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from walletscore.functions.constants import nested_literal
from walletscore.functions.temporal import DAY_MICROS
from walletscore.operators.running import with_range_index, with_slices
from walletscore.operators.skew import HotKeys, broadcast_if_small, find_hot_keys
from walletscore.session import get_parallelism
from walletscore.sources.storage import materialize
from walletscore.vocabulary import ACCOUNT, WINDOW_DAYS

MAX_BUCKETS = 65_536
_BUCKETS_PER_TASK = 4
_SAMPLED_ROWS_PER_BUCKET = 100

_TIEBREAK_COLUMNS = ("transaction_id", "amount")
_BUCKET_KEYS = ("_lane", "_slice", ACCOUNT)


@dataclass(frozen=True)
class TrailingWindow:
    """A window's width, the names of its sum and count output columns, and its input column."""

    days: int = WINDOW_DAYS
    momentum: str = "momentum"
    velocity: str = "velocity"
    column: str = "amount"

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"a window must span at least one day, not {self.days}")


# Maps an output column name to (window width in days, SQL aggregate expression).
_Measures = Mapping[str, tuple[int, str]]


def _build_measures(windows: Sequence[TrailingWindow]) -> _Measures:
    measures = {}
    for w in windows:
        measures[w.momentum] = (w.days, f"sum({w.column})")
        measures[w.velocity] = (w.days, f"count({w.column})")
    return measures


def _with_trailing_aggregates(
    df: DataFrame,
    measures: _Measures,
    partition_cols: Sequence[str],
    tiebreak_cols: Sequence[str],
) -> DataFrame:
    """Add each measure as its running total minus expired rows, in one shuffle and one sort."""
    time_spec = f"PARTITION BY {', '.join(partition_cols)} ORDER BY micros"
    row_spec = ", ".join([time_spec, *(f"{name} NULLS LAST" for name in tiebreak_cols)])
    running_totals, window_totals = {}, {}
    for name, (days, agg_sql) in measures.items():
        expired_frame = (
            f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days * DAY_MICROS}L PRECEDING"
        )
        running_totals[name] = F.expr(
            f"{agg_sql} OVER ({row_spec} ROWS UNBOUNDED PRECEDING)"
        )
        window_totals[name] = F.expr(
            f"{name} - zeroifnull({agg_sql} OVER ({time_spec} {expired_frame}))"
        )
    return df.withColumns(running_totals).withColumns(window_totals)


def _null_when_empty(df: DataFrame, windows: Sequence[TrailingWindow]) -> DataFrame:
    return df.withColumns(
        {
            w.momentum: F.expr(f"CASE WHEN {w.velocity} > 0 THEN {w.momentum} END")
            for w in windows
        }
    )


def with_epoch_micros(df: DataFrame) -> DataFrame:
    """Replace ``ts`` with ``micros``, the epoch microseconds used to order the windows."""
    if isinstance(df.schema["amount"].dataType, DoubleType | FloatType):
        raise TypeError(
            "running totals of floats are inexact; pass the log through conform_log"
        )
    return df.withColumn("micros", F.unix_micros("ts")).drop("ts")


def compute_unskewed_windows(
    df: DataFrame, windows: Sequence[TrailingWindow]
) -> DataFrame:
    """Compute windows for accounts that each fit in one task. Apply ``with_epoch_micros`` first."""
    windowed_df = _with_trailing_aggregates(
        df, _build_measures(windows), [ACCOUNT], _TIEBREAK_COLUMNS
    )
    return _null_when_empty(windowed_df, windows)


def _compute_phase_boundaries(
    df: DataFrame, n_buckets: int, period: int, row_estimate: int
) -> tuple[Counter, int]:
    """Return the phase boundaries of equal-sized buckets and an upper bound on periods spanned.

    Only a bounded sample of rows keeps its phase. All other rows collapse into one null group.
    """
    sampled_phase = F.expr(
        f"if(rand(0) < {n_buckets * _SAMPLED_ROWS_PER_BUCKET / row_estimate}D, _phase, NULL)"
    )
    probabilities = nested_literal(
        [i / n_buckets for i in range(1, n_buckets)], "array<double>"
    )
    periods_expr = F.expr(f"(max(latest) - min(earliest)) DIV {period}L + 2")
    quantiles, max_periods = (
        df.withColumn("_phase", sampled_phase)
        .groupBy("_phase")
        .agg(
            *map(
                F.expr,
                ("count(*) AS n", "min(micros) AS earliest", "max(micros) AS latest"),
            )
        )
        .agg(
            F.percentile("_phase", probabilities, F.col("n")).cast("array<bigint>"),
            periods_expr,
        )
        .first()
    )
    return Counter(quantiles), max_periods


def _with_lane_partitions(
    df: DataFrame, period: int, row_estimate: int
) -> tuple[DataFrame, int]:
    """Add ``_lane``, ``_slice`` and ``_task``; also return an upper bound on cells per account.

    ``_lane`` identifies a bucket by its starting phase. A hot phase that would fill several buckets
    gets its own, which is sliced in tiebreak order. Other buckets have only slice 0.
    """
    n_buckets = min(_BUCKETS_PER_TASK * get_parallelism(df.sparkSession), MAX_BUCKETS)
    phase_df = df.withColumn("_phase", F.expr(f"pmod(micros, {period}L)"))
    boundaries, max_periods = _compute_phase_boundaries(
        phase_df, n_buckets, period, row_estimate
    )
    hot_phases = [phase for phase, count in boundaries.items() if count > 1]

    starts = sorted({0, *boundaries, *(phase + 1 for phase in hot_phases)})
    start_array = nested_literal(starts, "array<bigint>")
    indexed_df = with_range_index(phase_df, "_phase", start_array, len(starts), "_task")
    bucketed_df = indexed_df.withColumn(
        "_lane", F.element_at(start_array, F.col("_task"))
    ).drop("_phase")
    if not hot_phases:
        return bucketed_df.withColumn("_slice", F.lit(0)), max_periods * len(starts)

    is_hot = F.col("_lane").isin(hot_phases)
    hot_row_estimate = (
        row_estimate * sum(boundaries[phase] for phase in hot_phases) // n_buckets
    )
    sliced_df, n_slices = with_slices(
        bucketed_df.filter(is_hot), ["_lane", *_TIEBREAK_COLUMNS], hot_row_estimate
    )
    skewed_df = sliced_df.withColumn("_task", F.col("_slice"))
    unskewed_df = bucketed_df.filter(~is_hot).withColumn("_slice", F.lit(0))
    return skewed_df.unionByName(unskewed_df), max_periods * (len(starts) + n_slices)


def _aggregate_other_lanes(df: DataFrame, measures: _Measures) -> DataFrame:
    """For each cell, compute the contribution of other buckets to its rows' windows.

    A cell behaves like a single transaction at its start time, so the same window logic applies.
    """
    cells_df = df.groupBy(*_BUCKET_KEYS, F.expr("_cell AS micros")).agg(
        *(
            F.expr(f"{agg_sql} AS _cell_{name}")
            for name, (_, agg_sql) in measures.items()
        )
    )

    def build_cell_measures(prefix: str) -> _Measures:
        return {
            prefix + name: (days, f"sum(_cell_{name})")
            for name, (days, _) in measures.items()
        }

    bucket_totals_df = _with_trailing_aggregates(
        cells_df, build_cell_measures("_own_"), _BUCKET_KEYS, []
    )
    other_exprs = (
        f"zeroifnull(_all_{x}) - zeroifnull(_own_{x}) AS _other_{x}" for x in measures
    )
    totals_df = _with_trailing_aggregates(
        bucket_totals_df, build_cell_measures("_all_"), [ACCOUNT], ["_slice"]
    )
    return totals_df.selectExpr(*_BUCKET_KEYS, "micros AS _cell", *other_exprs)


def compute_skewed_windows(
    df: DataFrame, windows: Sequence[TrailingWindow], hot_keys: HotKeys
) -> DataFrame:
    """Compute windows for hot accounts of any size. Apply ``with_epoch_micros`` first."""
    # Materialize the hot rows: they are scanned three times and are a narrow subset of the log.
    df = materialize(df)
    measures = _build_measures(windows)
    period = gcd(*(w.days for w in windows)) * DAY_MICROS
    cell_start = F.expr(f"micros - pmod(micros, {period}L) + _lane")
    bucketed_df, cells_per_account = _with_lane_partitions(df, period, hot_keys.rows)
    other_totals_df = _aggregate_other_lanes(
        bucketed_df.withColumn("_cell", cell_start), measures
    )
    other_totals_df = broadcast_if_small(
        other_totals_df, at_most_rows=cells_per_account * len(hot_keys.values)
    )
    # Assign buckets to partitions round-robin. Hash partitioning would be uneven, and AQE would
    # coalesce the partitions again because a hot account's rows compress so well.
    partitioned_df = bucketed_df.repartitionById(
        get_parallelism(df.sparkSession), "_task"
    )
    windowed_df = (
        _with_trailing_aggregates(
            partitioned_df, measures, [*_BUCKET_KEYS, "_task"], _TIEBREAK_COLUMNS
        )
        .withColumn("_cell", cell_start)
        .join(other_totals_df, [*_BUCKET_KEYS, "_cell"], "left")
        .selectExpr(
            *df.columns, *(f"zeroifnull({x}) + _other_{x} AS {x}" for x in measures)
        )
    )
    return _null_when_empty(windowed_df, windows)


def with_trailing_windows(
    df: DataFrame, windows: Sequence[TrailingWindow] = (TrailingWindow(),)
) -> DataFrame:
    """Add each window's momentum and velocity. Account and timestamp must be non-null.

    Velocity counts the window's non-null amounts. Momentum is their signed sum, null if none. The
    input is scanned several times, so materialize it first if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, ACCOUNT)
    windowed_df = hot_keys.route(
        with_epoch_micros(df),
        ordinary=lambda unskewed_df: compute_unskewed_windows(unskewed_df, windows),
        hot=lambda skewed_df: compute_skewed_windows(skewed_df, windows, hot_keys),
    )
    result_df = windowed_df.withColumn("ts", F.timestamp_micros("micros"))
    return result_df.select(*df.columns, *_build_measures(windows))
