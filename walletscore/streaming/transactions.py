"""Streaming jobs that ingest transactions and update rolling windows, labels and scores."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletscore.functions.temporal import instant
from walletscore.operators.features import (
    RFM_TOTALS,
    total_aggregates,
    valid_rows,
    with_rfm,
)
from walletscore.operators.incremental import FeatureStore, WindowStore
from walletscore.operators.labeling import with_labels
from walletscore.operators.merging import latest_versions
from walletscore.operators.scoring import (
    as_requests,
    format_for_serving,
    probability_expr,
)
from walletscore.session import cached
from walletscore.sources.batches import BatchTable
from walletscore.sources.deliveries import (
    REJECTED_LINE_SCHEMA,
    filter_accepted_lines,
    parse_lines,
    rejected_lines,
)
from walletscore.sources.registry import Registry
from walletscore.sources.tables import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from walletscore.sources.upserts import BATCH_NO, UpsertTable, build_bucket_expr
from walletscore.streaming.inboxes import with_line_ids
from walletscore.streaming.sinks import start_foreach_batch
from walletscore.vocabulary import ACCOUNT, LABEL, RFM, WINDOW_DAYS

_VERSION_SCHEMA = (
    f"{TRANSACTION_SCHEMA}, file_name string, delivered_at timestamp, line_id bigint, "
    "deliveries bigint"
)
_RFM_SCHEMA = "account_id bigint, txn_count bigint, amount_total decimal(38,2), last_txn timestamp"
_SCORE_SCHEMA = (
    "account_id bigint, amount_mean double, avg_momentum double, max_velocity bigint, "
    "probability double, is_high_risk int"
)


class DeliveryLoader:
    """Upserts delivered CSV lines into a table holding the latest version of each transaction."""

    def __init__(self, spark: SparkSession, output_path: str):
        self._output_path = output_path
        bucket = build_bucket_expr(spark, output_path, "transaction_id")
        self._table = UpsertTable(
            spark,
            f"{output_path}/transactions",
            _VERSION_SCHEMA,
            "transaction_id",
            part=bucket,
        )
        self.rejected = BatchTable(
            spark, f"{output_path}/rejected_lines", REJECTED_LINE_SCHEMA
        )

    def _load(self, batch_id: int, lines: DataFrame) -> None:
        with cached(parse_lines(with_line_ids(lines))) as parsed:
            self.rejected.write(batch_id, rejected_lines(parsed))
            # Compare with the stored version so an out-of-order delivery can't overwrite newer data.
            updates = (
                filter_accepted_lines(parsed)
                .drop("line_no")
                .selectExpr("*", "1L AS deliveries")
            )
            existing = self._table.read(
                updates.select("transaction_id").distinct()
            ).drop(BATCH_NO)
            self._table.upsert(batch_id, latest_versions(existing.unionByName(updates)))

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Start ingesting a stream of archived lines or lines from ``CSV_DELIVERIES``."""
        return start_foreach_batch(lines, self._load, self._output_path)

    def read(self) -> DataFrame:
        """Return each transaction with its latest source file and number of delivered lines."""
        return self._table.read().select(
            *TRANSACTION_COLUMNS, "file_name", "deliveries"
        )


class WindowTracker:
    """Maintains each transaction's trailing sum and count, updating them when late rows arrive."""

    def __init__(self, spark: SparkSession, output_path: str, days: int = WINDOW_DAYS):
        self._output_path = output_path
        self.store = WindowStore(spark, output_path, days)

    def start(self, transactions: DataFrame) -> StreamingQuery:
        """Start updating window aggregates from a transaction stream."""
        return start_foreach_batch(
            transactions, self.store.apply_load, self._output_path
        )

    def read(self) -> DataFrame:
        """Return transactions that have an account and timestamp, with their window aggregates."""
        return self.store.read()


class LabelTracker:
    """Maintains each account's recency, frequency, monetary value and proxy label.

    Only three aggregates are stored per account. Recency and label are derived at read time, so
    inactive accounts stay current too. All accounts use the same ``as_of`` time and the labeler
    loaded at construction.
    """

    def __init__(
        self, spark: SparkSession, registry_path: str, output_path: str, as_of: datetime
    ):
        self._labeler = Registry(spark, registry_path).current_labeler()
        self._output_path = output_path
        self._as_of = as_of
        bucket = build_bucket_expr(spark, output_path, ACCOUNT)
        self._totals = UpsertTable(
            spark, f"{output_path}/totals", _RFM_SCHEMA, ACCOUNT, part=bucket
        )

    def start(self, transactions: DataFrame) -> StreamingQuery:
        """Start updating account totals from a transaction stream."""
        totals = (
            valid_rows(transactions).groupBy(ACCOUNT).agg(*total_aggregates(RFM_TOTALS))
        )
        updates = totals.to(StructType.fromDDL(_RFM_SCHEMA))
        return start_foreach_batch(
            updates, self._totals.upsert, self._output_path, self._totals.has
        )

    def read(self) -> DataFrame:
        """Return each account's RFM values and label.

        Late rows are fully counted and never move ``last_txn`` backwards.
        """
        labelled = with_labels(
            with_rfm(self._totals.read(), instant(self._as_of)), self._labeler
        )
        return labelled.select(ACCOUNT, "last_txn", *RFM, "cluster", LABEL)


class AccountRescorer:
    """Rescores the accounts affected by each batch, using the champion loaded at stream start.

    Features are stored at that champion's window width. A champion with a different width requires
    a new output directory.
    """

    def __init__(
        self, spark: SparkSession, registry_path: str, output_path: str, as_of: datetime
    ):
        self._registry = Registry(spark, registry_path)
        self._output_path = output_path
        self._as_of = as_of
        path = f"{output_path}/scores"
        bucket = build_bucket_expr(spark, output_path, ACCOUNT)
        self._scores = UpsertTable(spark, path, _SCORE_SCHEMA, ACCOUNT, part=bucket)

    def start(self, transactions: DataFrame) -> StreamingQuery:
        """Load the champion and start rescoring accounts from a transaction stream."""
        spark, (version, forest) = (
            transactions.sparkSession,
            self._registry.load_champion(),
        )
        probability = probability_expr(spark, {"probability": forest})
        window_days = self._registry.widths()[version]
        feature_store = FeatureStore(
            spark, f"{self._output_path}/features", window_days
        )

        def rescore_batch(batch_id: int, batch_df: DataFrame) -> None:
            feature_store.apply_load(batch_id, batch_df)
            requests = as_requests(feature_store.read(self._as_of, touched_by=batch_id))
            scored = format_for_serving(requests.select("*", probability))
            self._scores.upsert(
                batch_id, scored.select(ACCOUNT, "derived.*", "probability", LABEL)
            )

        return start_foreach_batch(transactions, rescore_batch, self._output_path)

    def read(self) -> DataFrame:
        """Return each account's predictors and latest score."""
        return self._scores.read().drop(BATCH_NO)
