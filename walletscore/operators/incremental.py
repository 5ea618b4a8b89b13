"""Feature tables updated incrementally per load, with support for arbitrarily late data.

History is partitioned by account bucket and by period, where a period is one window wide. A row can
affect or provide context for windows only in its own period and the two adjacent ones, so a load
reads just those partitions. A late row therefore costs three partition reads and does not widen the
scan for any other row.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from walletscore.functions.temporal import DAY_MICROS, instant
from walletscore.operators.features import (
    ACTIVITY_COLUMNS,
    ACTIVITY_SCHEMA,
    FEATURES,
    total_merge_aggregates,
    invalid_rows,
    valid_rows,
    with_features,
)
from walletscore.operators.skew import lookup_join
from walletscore.operators.windows import TrailingWindow, with_trailing_windows
from walletscore.session import run_concurrently
from walletscore.sources.batches import BatchTable
from walletscore.sources.storage import materialize, scratch_scope
from walletscore.sources.tables import SCHEMAS
from walletscore.sources.upserts import BATCH_NO, UpsertTable, build_bucket_expr
from walletscore.vocabulary import ACCOUNT, WINDOW_DAYS

_HISTORY_SCHEMA = f"serial bigint, load_no bigint, {ACTIVITY_SCHEMA}"
_TOTALS_SCHEMA = (
    "account_id bigint, txn_count bigint, amount_total decimal(38,2), last_txn timestamp, "
    "amount_count bigint, momentum_total decimal(38,2), momentum_count bigint, max_velocity bigint"
)


class LoadHistory:
    """Stores the rows of all loads, numbered from 0. ``part`` is the SQL partition expression."""

    def __init__(self, spark: SparkSession, path: str, days: int):
        self._spark = spark
        self._width = f"{days * DAY_MICROS}L"
        period_start = f"(unix_micros(ts) - pmod(unix_micros(ts), {self._width}))"
        self._period = f"({period_start} DIV {self._width})"
        self.bucket = build_bucket_expr(spark, path, ACCOUNT)
        self.part = f"{self._period} || '_' || {self.bucket}"
        self._rows = UpsertTable(spark, f"{path}/rows", _HISTORY_SCHEMA, part=self.part)
        self.set_aside = BatchTable(spark, f"{path}/set_aside", SCHEMAS["txn_log"])

    def record(self, load_no: int, log_rows: DataFrame) -> None:
        """Write a load idempotently. Rows get a surrogate key, since ids may repeat or be null."""
        valid_df = valid_rows(log_rows).selectExpr(
            "*", "monotonically_increasing_id() AS serial", f"{load_no}L AS load_no"
        )
        writes = [
            partial(self._rows.upsert, load_no, valid_df),
            partial(self.set_aside.write, load_no, invalid_rows(log_rows)),
        ]
        run_concurrently(self._spark, writes)

    def touched_accounts(self, load_no: int) -> DataFrame:
        """Return the distinct accounts in the load."""
        return self._rows.changes(load_no).select(ACCOUNT).distinct()

    def _nearby(self, new_rows: DataFrame, load_no: int) -> DataFrame:
        """Return earlier loads' rows within one window width of a new row for the same account."""
        shifted = (
            f"timestamp_micros(unix_micros(ts) + {shift} * {self._width})"
            for shift in (-1, 0, 1)
        )
        lookup_keys = new_rows.selectExpr(
            ACCOUNT, f"explode(array({', '.join(shifted)})) AS ts"
        )
        spans = (
            new_rows.groupBy(ACCOUNT, F.expr(f"{self._period} AS period"))
            .agg(F.expr("struct(min(ts) AS first, max(ts) AS last) AS span"))
            .groupBy(ACCOUNT)
            .agg(
                F.expr("map_from_entries(collect_list(struct(period, span))) AS spans")
            )
        )
        jobs = [partial(self._rows.parts_of, lookup_keys), partial(materialize, spans)]
        partitions, spans = run_concurrently(self._spark, jobs)
        history = self._rows.read(parts=partitions).filter(F.col("load_no") < load_no)

        def micros_since(shift: int, bound: str) -> str:
            return f"(unix_micros(ts) - unix_micros(spans[{self._period} + {shift}].{bound}))"

        is_affected = f"({micros_since(0, 'first')} >= 0 OR {micros_since(-1, 'last')} < {self._width}) IS TRUE"
        is_context = f"{micros_since(0, 'first')} < 0 OR -{micros_since(1, 'first')} < {self._width}"
        return (
            lookup_join(history, spans, ACCOUNT, "inner")
            .filter(f"{is_affected} OR {is_context}")
            .selectExpr(
                *history.columns, "false AS is_new", f"{is_affected} AS is_affected"
            )
        )

    def around(self, load_no: int) -> DataFrame:
        """Return a load's rows plus rows from earlier loads within one window width of them.

        ``is_new`` flags the load's own rows. ``is_affected`` flags every row whose window the load
        may change; the rest only provide lookback context for those windows.
        """
        new_rows = self._rows.changes(load_no)
        df = new_rows.selectExpr("*", "true AS is_new", "true AS is_affected")
        if load_no > 0:
            df = df.unionByName(materialize(self._nearby(new_rows, load_no)))
        return df.drop(BATCH_NO)


class WindowStore:
    """Stores each transaction's trailing sum and count, updating them for late-arriving rows."""

    def __init__(self, spark: SparkSession, path: str, days: int = WINDOW_DAYS):
        self.history = LoadHistory(spark, f"{path}/history", days)
        self._window = TrailingWindow(
            days, f"spending_momentum_{days}d", f"txn_velocity_{days}d"
        )
        result_schema = (
            f"{self._window.momentum} double, {self._window.velocity} bigint"
        )
        self._schema = f"{_HISTORY_SCHEMA}, {result_schema}"
        key_columns = ("serial", "load_no", ACCOUNT, "ts")
        partition_expr = self.history.part
        self._table = UpsertTable(
            spark, f"{path}/windows", self._schema, *key_columns, part=partition_expr
        )

    @scratch_scope()
    def apply_load(self, load_no: int, log_rows: DataFrame) -> None:
        """Upsert the load's rows and the existing rows it affects. Reapplying a load is a no-op."""
        if self._table.has(load_no):
            return
        self.history.record(load_no, log_rows)
        windowed = with_trailing_windows(self.history.around(load_no), [self._window])
        updates = windowed.filter("is_affected").to(StructType.fromDDL(self._schema))
        self._table.upsert(load_no, updates)

    def read(self) -> DataFrame:
        """Return one row per loaded transaction with a non-null account and timestamp."""
        result_columns = (self._window.momentum, self._window.velocity)
        return self._table.read().select(*ACTIVITY_COLUMNS, *result_columns)


class FeatureStore:
    """Stores account features as running totals, updated with a delta from each load.

    A load's windows need only the history within one window width of its rows, so an account's
    older history is never shuffled or sorted again.
    """

    def __init__(self, spark: SparkSession, path: str, days: int = WINDOW_DAYS):
        self.history = LoadHistory(spark, f"{path}/history", days)
        self._days = days
        self._totals = UpsertTable(
            spark, f"{path}/totals", _TOTALS_SCHEMA, ACCOUNT, part=self.history.bucket
        )

    def _differences(self, load_no: int) -> DataFrame:
        """Compute deltas to each account's totals by comparing windows with and without the load.

        Rows included only as lookback context have truncated windows. Their momentum cancels out
        in the delta, and their velocity cannot exceed the stored maximum.
        """
        old_amount = F.expr("if(is_new, NULL, amount)")
        df = self.history.around(load_no).withColumn("old_amount", old_amount)
        old_window = TrailingWindow(
            self._days, "old_momentum", "old_velocity", "old_amount"
        )
        windowed = with_trailing_windows(df, [TrailingWindow(self._days), old_window])
        new_filter = "FILTER (WHERE is_new)"
        old_filter = "FILTER (WHERE NOT is_new)"
        delta_exprs = (
            f"count(transaction_id) {new_filter} AS txn_count",
            f"sum(amount) {new_filter} AS amount_total",
            "max(ts) AS last_txn",
            f"count(amount) {new_filter} AS amount_count",
            f"sum(momentum) - zeroifnull(sum(old_momentum) {old_filter}) AS momentum_total",
            f"count(momentum) - count(old_momentum) {old_filter} AS momentum_count",
            "max(velocity) AS max_velocity",
        )
        return windowed.groupBy(ACCOUNT).agg(*map(F.expr, delta_exprs))

    @scratch_scope()
    def apply_load(self, load_no: int, log_rows: DataFrame) -> None:
        """Upsert totals for the accounts in a load. Reapplying a load is a no-op."""
        if self._totals.has(load_no):
            return
        self.history.record(load_no, log_rows)
        existing_totals = self._totals.read(
            self.history.touched_accounts(load_no)
        ).drop(BATCH_NO)
        partial_totals = existing_totals.unionByName(self._differences(load_no))
        totals = partial_totals.groupBy(ACCOUNT).agg(*total_merge_aggregates())
        self._totals.upsert(load_no, totals.to(StructType.fromDDL(_TOTALS_SCHEMA)))

    def read(self, as_of: datetime, touched_by: int | None = None) -> DataFrame:
        """Return features and ``last_load`` for all accounts, or those in load ``touched_by``."""
        totals = (
            self._totals.read()
            if touched_by is None
            else self._totals.changes(touched_by)
        )
        features = with_features(totals, instant(as_of))
        return features.selectExpr(ACCOUNT, *FEATURES, f"int({BATCH_NO}) AS last_load")
