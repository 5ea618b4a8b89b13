"""Behavioural features of accounts, derived from the transaction log."""

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial
from math import ceil

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletscore.functions import window_totals
from walletscore.functions.constants import nested_literal
from walletscore.functions.temporal import (
    DAY_MICROS,
    as_utc,
    elapsed_days,
    instant,
    period_index,
    utc_date,
)
from walletscore.operators.running import running_totals
from walletscore.operators.skew import find_hot_keys
from walletscore.operators.windows import (
    TrailingWindow,
    with_epoch_micros,
    compute_skewed_windows,
    compute_unskewed_windows,
    with_trailing_windows,
)
from walletscore.session import run_concurrently
from walletscore.sources.storage import materialize
from walletscore.vocabulary import ACCOUNT, PREDICTORS, RFM, WINDOW_DAYS

# Pickle the module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(window_totals)

# Approximate number of rows a task holds in memory while aggregating its accounts.
_ROWS_PER_BUCKET = 250_000

ACTIVITY_COLUMNS = ("transaction_id", ACCOUNT, "ts", "amount")
ACTIVITY_SCHEMA = (
    "transaction_id bigint, account_id bigint, ts timestamp, amount decimal(18,2)"
)
FEATURES = ("txn_count", "amount_sum", *PREDICTORS, "recency_days")

_IS_VALID = f"{ACCOUNT} IS NOT NULL AND ts IS NOT NULL"

# Totals used to derive features: name -> (aggregate expression, function to merge partial totals).
_TOTALS = {
    "txn_count": ("count(transaction_id)", "sum"),
    "amount_total": ("sum(amount)", "sum"),
    "last_txn": ("max(ts)", "max"),
    "amount_count": ("count(amount)", "sum"),
    "momentum_total": ("sum(momentum)", "sum"),
    "momentum_count": ("count(momentum)", "sum"),
    "max_velocity": ("max(velocity)", "max"),
}
RFM_TOTALS = ("txn_count", "amount_total", "last_txn")


def valid_rows(log: DataFrame) -> DataFrame:
    """Return the ``ACTIVITY_COLUMNS`` of rows with a non-null account and timestamp."""
    return log.filter(_IS_VALID).select(*ACTIVITY_COLUMNS)


def invalid_rows(log: DataFrame) -> DataFrame:
    """Return rows with a null account or timestamp, unchanged, for quarantine."""
    return log.filter(f"NOT ({_IS_VALID})")


def total_aggregates(names: Sequence[str] = tuple(_TOTALS)) -> list[Column]:
    """Return aggregate expressions that compute the named totals from windowed rows."""
    return [F.expr(f"{_TOTALS[name][0]} AS {name}") for name in names]


def total_merge_aggregates(names: Sequence[str] = tuple(_TOTALS)) -> list[Column]:
    """Return aggregate expressions that merge an account's partial totals."""
    return [F.expr(f"{_TOTALS[name][1]}({name}) AS {name}") for name in names]


def _mean(total: str, count: str) -> Column:
    # Sum money as decimals and divide last, so offsetting amounts give exactly 0.
    return F.expr(f"try_divide(double({total}), {count})")


def _with_means(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {
            "amount_mean": _mean("amount_total", "amount_count"),
            "avg_momentum": _mean("momentum_total", "momentum_count"),
        }
    )


def with_rfm(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add ``amount_sum`` and ``recency_days`` to rows that contain the ``RFM_TOTALS``."""
    derived = {
        "amount_sum": F.expr("coalesce(double(amount_total), 0D)"),
        "recency_days": elapsed_days("last_txn", "as_of"),
    }
    return totals.withColumn("as_of", as_of).withColumns(derived).drop("as_of")


def with_features(totals: DataFrame, as_of: Column) -> DataFrame:
    """Add the remaining ``FEATURES`` to rows that contain all totals."""
    return _with_means(with_rfm(totals, as_of))


def transaction_windows(log: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Return every timestamped row with its account's trailing signed sum and count.

    Rows without an account get nulls and bypass the shuffle.
    """
    timestamped = log.filter("ts IS NOT NULL")
    windowed = with_trailing_windows(
        timestamped.filter(_IS_VALID), [TrailingWindow(days)]
    )
    return windowed.unionByName(
        invalid_rows(timestamped), allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (momentum, velocity)",
        f"double(momentum) AS spending_momentum_{days}d",
        f"velocity AS txn_velocity_{days}d",
    )


def account_rfm(log: DataFrame, as_of: datetime) -> DataFrame:
    """Compute RFM per account. ``as_of`` is only used for recency and does not filter rows."""
    totals = valid_rows(log).groupBy(ACCOUNT).agg(*total_aggregates(RFM_TOTALS))
    return with_rfm(totals, instant(as_of)).select(ACCOUNT, *RFM)


def _account_totals(log: DataFrame, days: int) -> DataFrame:
    windowed = with_trailing_windows(valid_rows(log), [TrailingWindow(days)])
    return windowed.groupBy(ACCOUNT).agg(*total_aggregates())


def account_feature_rows(
    log: DataFrame, as_of: datetime, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute ``FEATURES`` per account. ``as_of`` is used for recency and does not filter rows."""
    return with_features(_account_totals(log, days), instant(as_of)).select(
        ACCOUNT, *FEATURES
    )


def _totals_by_bucket(
    df: DataFrame, window: TrailingWindow, row_count: int
) -> DataFrame:
    """Aggregate accounts that each fit in one task. Deduplication and windowing share a shuffle."""
    n_buckets = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(row_count / _ROWS_PER_BUCKET),
    )
    width = window.days * DAY_MICROS
    scale = df.schema["amount"].dataType.scale
    decimal_type = f"decimal(38,{scale})"
    schema = (
        f"{ACCOUNT} bigint, txn_count bigint, amount_total {decimal_type}, amount_count bigint, "
        f"momentum_total {decimal_type}, momentum_count bigint, max_velocity bigint"
    )
    minor_units = df.withColumn("amount", F.expr(f"bigint(amount * {10**scale})"))
    bucketed = minor_units.withColumn(
        "lot", F.expr(f"int(pmod(hash({ACCOUNT}), {n_buckets}))")
    )
    by_bucket = bucketed.repartitionById(n_buckets, "lot").groupBy("lot")
    return by_bucket.applyInArrow(
        lambda bucket: window_totals.compute_account_totals(bucket, width, scale),
        schema,
    )


def _latest_revision_totals(log: DataFrame, days: int, revision: str) -> DataFrame:
    """Compute the totals for the predictors using only the latest revision of each transaction."""
    spark = log.sparkSession
    window = TrailingWindow(days)
    keyed = log.dropna(subset=ACCOUNT).select(
        *ACTIVITY_COLUMNS, F.col(revision).alias("revision")
    )
    df = with_epoch_micros(keyed)
    hot_keys, row_count = run_concurrently(
        spark, [partial(find_hot_keys, df, ACCOUNT), df.count]
    )
    if not hot_keys.values:
        return _totals_by_bucket(df, window, row_count)

    def compute_skewed_totals() -> DataFrame:
        max_revision = F.max("revision").over(
            Window.partitionBy("transaction_id", ACCOUNT)
        )
        ranked = df.filter(hot_keys.matches).withColumn("newest", max_revision)
        latest = ranked.filter("transaction_id IS NULL OR revision = newest")
        timestamped = latest.dropna(subset="micros").drop("revision", "newest")
        accounts = compute_skewed_windows(timestamped, [window], hot_keys).groupBy(
            ACCOUNT
        )
        return materialize(
            accounts.agg(*total_aggregates([x for x in _TOTALS if x != "last_txn"]))
        )

    unskewed_totals = _totals_by_bucket(df.filter(~hot_keys.matches), window, row_count)
    totals = run_concurrently(
        spark, [compute_skewed_totals, partial(materialize, unskewed_totals)]
    )
    return totals[0].unionByName(totals[1])


def account_predictors(
    log: DataFrame, days: int = WINDOW_DAYS, revision: str | None = None
) -> DataFrame:
    """Compute each account's transaction count and predictors, which need no as-of timestamp.

    A log with ``ACTIVITY_SCHEMA`` may contain superseded rows if ``revision`` names a version
    column. Only rows with the highest revision per account and transaction id are then used.
    """
    totals = (
        _latest_revision_totals(log, days, revision)
        if revision
        else _account_totals(log, days)
    )
    return _with_means(totals).select(ACCOUNT, "txn_count", *PREDICTORS)


def features_by_width(log: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Compute each account's mean momentum and peak velocity for each window width, in days."""
    windows = [
        TrailingWindow(days, f"momentum_{days}", f"velocity_{days}") for days in widths
    ]
    feature_structs = [
        F.struct(
            F.lit(w.days).alias("window_days"),
            _mean(f"sum({w.momentum})", f"count({w.momentum})").alias("avg_momentum"),
            F.max(w.velocity).alias("max_velocity"),
        )
        for w in windows
    ]
    accounts = with_trailing_windows(valid_rows(log), windows).groupBy(ACCOUNT)
    return accounts.agg(F.array(*feature_structs).alias("widths")).select(
        ACCOUNT, F.inline("widths")
    )


def find_velocity_spikes(
    log: DataFrame, days: int = WINDOW_DAYS, min_rise_pct: int = 300
) -> DataFrame:
    """Find each account's largest window-over-window velocity rise of at least ``min_rise_pct``.

    Rows with the same timestamp share a previous velocity and the last has the highest velocity, so
    the selected row always includes all transactions at that timestamp. The earliest wins ties.
    """
    windows = [
        TrailingWindow(days),
        TrailingWindow(2 * days, "both_momentum", "both_velocity"),
    ]
    spikes = (
        with_trailing_windows(valid_rows(log).filter("amount IS NOT NULL"), windows)
        .withColumn("previous", F.expr("both_velocity - velocity"))
        .filter(
            f"previous > 0 AND 100 * (velocity - previous) >= {min_rise_pct} * previous"
        )
        .withColumn("rise_pct", F.expr("100 * (velocity - previous) / previous"))
    )
    largest_spike = F.expr(
        "min(struct(-rise_pct AS fall, ts, velocity, previous)) AS spike"
    )
    return (
        spikes.groupBy(ACCOUNT)
        .agg(largest_spike)
        .selectExpr(
            ACCOUNT,
            "spike.ts AS spike_ts",
            "spike.velocity AS velocity",
            "spike.previous AS previous_velocity",
            "-spike.fall AS rise_pct",
        )
    )


def _totals_at_cutoffs(
    df: DataFrame, names: Sequence[str], cutoffs: Sequence[date]
) -> DataFrame:
    """Compute totals over the rows strictly before each cutoff, for accounts that have any.

    Rows are first aggregated by account and period. Each period's running totals are then
    forward-filled to every cutoff until the account's next non-empty period.
    """
    utc_cutoffs = sorted({as_utc(cutoff) for cutoff in cutoffs})
    window_spec = f"PARTITION BY {ACCOUNT} ORDER BY period"
    running_exprs = (
        f"{_TOTALS[x][1]}({x}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) {x}"
        for x in names
    )
    fill_length = (
        f"lead(period, 1, {len(utc_cutoffs)}) OVER ({window_spec}) - period AS lasting"
    )
    fill_cutoffs = F.slice(
        nested_literal(utc_cutoffs, "array<timestamp>"), F.col("period") + 1, "lasting"
    )
    return (
        df.groupBy(ACCOUNT, period_index("ts", utc_cutoffs).alias("period"))
        .agg(*total_aggregates(names))
        .selectExpr(ACCOUNT, "period", fill_length, *running_exprs)
        .withColumn("cutoff_at", F.explode(fill_cutoffs))
        .withColumn("cutoff", utc_date("cutoff_at"))
    )


def _rows_before(log: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    return valid_rows(log).filter(F.col("ts") < instant(max(cutoffs)))


def feature_snapshots(
    log: DataFrame, cutoffs: Sequence[date], days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute each account's ``FEATURES`` as of midnight UTC on each cutoff date.

    Windows only look back, so they are computed once for all cutoffs.
    """
    windowed = with_trailing_windows(_rows_before(log, cutoffs), [TrailingWindow(days)])
    totals = _totals_at_cutoffs(windowed, tuple(_TOTALS), cutoffs)
    return with_features(totals, F.col("cutoff_at")).select(
        ACCOUNT, "cutoff", *FEATURES
    )


def rfm_snapshots(log: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Compute each account's recency, frequency and spend as of midnight UTC on each cutoff."""
    totals = _totals_at_cutoffs(_rows_before(log, cutoffs), RFM_TOTALS, cutoffs)
    return with_rfm(totals, F.col("cutoff_at")).select(ACCOUNT, "cutoff", *RFM)


def predictors_as_of(
    applications: DataFrame, log: DataFrame, days: int = WINDOW_DAYS
) -> DataFrame:
    """Compute point-in-time predictors for each application's account as of ``applied_at``.

    Joining applications to their histories would multiply a high-volume account's rows by its
    number of applications. Instead, each application is unioned into its account's timeline as a
    row with a null amount and takes the running totals at that position.
    """
    application_events = applications.selectExpr(
        "applicant_id", ACCOUNT, "applied_at AS ts", "true AS asks"
    )
    history = valid_rows(log).withColumn("asks", F.lit(False))
    timeline = history.unionByName(
        application_events.filter(_IS_VALID), allowMissingColumns=True
    )
    hot_keys = find_hot_keys(timeline, ACCOUNT)
    windows = [TrailingWindow(days)]
    increments = {
        "history_rows": "bigint(NOT asks)",
        "amount_total": "amount",
        "amount_count": "bigint(amount IS NOT NULL)",
        "momentum_total": "if(asks, NULL, momentum)",
        "momentum_count": "bigint(NOT asks AND velocity > 0)",
    }

    def select_increments(windowed: DataFrame) -> DataFrame:
        return windowed.selectExpr(
            *("applicant_id", ACCOUNT, "micros", "asks"),
            *(f"{increment} AS {name}" for name, increment in increments.items()),
            "if(asks, NULL, velocity) AS max_velocity",
        )

    def compute_unskewed_totals(df: DataFrame) -> DataFrame:
        by_time = Window.partitionBy(ACCOUNT).orderBy("micros")
        running_window = by_time.rangeBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals = {name: F.sum(name).over(running_window) for name in increments}
        totals["max_velocity"] = F.max("max_velocity").over(running_window)
        return select_increments(compute_unskewed_windows(df, windows)).withColumns(
            totals
        )

    def compute_skewed_totals(df: DataFrame) -> DataFrame:
        materialized = materialize(
            select_increments(compute_skewed_windows(df, windows, hot_keys))
        )
        order_by = ["micros", "asks"]
        return running_totals(
            materialized,
            [ACCOUNT],
            order_by,
            [*increments],
            ["max_velocity"],
            hot_keys.rows,
        )

    application_totals = hot_keys.route(
        with_epoch_micros(timeline), compute_unskewed_totals, compute_skewed_totals
    ).filter("asks")
    invalid_applications = invalid_rows(application_events).selectExpr(
        "applicant_id", "0L AS history_rows"
    )
    predictors = _with_means(application_totals).select(
        "applicant_id", "history_rows", *PREDICTORS
    )
    return predictors.unionByName(invalid_applications, allowMissingColumns=True)
