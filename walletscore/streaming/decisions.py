"""Incremental account decisions and explanations from streamed CSV deliveries and corrections.

A correction retracts a transaction from sums and windows that already include it, and a maximum
cannot be updated by subtraction. Accounts affected by a batch are therefore recomputed from their
transactions. To support this, the stored log is bucketed by account, and a narrow index table maps
each transaction id to its current account and source line.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletscore.operators.features import account_predictors
from walletscore.operators.scoring import (
    CONTRIBUTION_COLUMNS,
    account_decisions,
    explanation_expr,
)
from walletscore.operators.skew import ROWS_PER_TASK
from walletscore.session import (
    SHUFFLE_PARTITIONS,
    override_conf,
    get_parallelism,
    run_concurrently,
)
from walletscore.sources.batches import BatchTable
from walletscore.sources.deliveries import (
    REJECTED_LINE_SCHEMA,
    filter_accepted_lines,
    parse_lines,
    rejected_lines,
)
from walletscore.sources.registry import Registry
from walletscore.sources.storage import materialize, scratch_scope
from walletscore.sources.tables import (
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    read_with_schema,
)
from walletscore.sources.upserts import (
    BATCH_NO,
    UpsertTable,
    get_or_init_bucket_count,
    build_bucket_expr,
)
from walletscore.streaming.inboxes import with_line_ids
from walletscore.streaming.sinks import start_foreach_batch
from walletscore.vocabulary import ACCOUNT

_ID = "transaction_id"

# Up to this many buckets, each task in the initial load keeps one file open per bucket.
_MAX_OPEN_FILES = 16
_UNSORTED_WRITE_CONF = {
    "spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES + 1)
}

# The highest-ranked line takes precedence for an id. Rows from the initial log have a null rank.
_RANK_FIELD = "rank struct<delivered_at timestamp, file_name string, line_id bigint>"
_LOG_SCHEMA = f"{TRANSACTION_SCHEMA}, {_RANK_FIELD}, withdrawn boolean"
_TXN_INDEX_SCHEMA = f"{_ID} bigint, {ACCOUNT} bigint, {_RANK_FIELD}"
_DECISION_SCHEMA = ", ".join(
    [
        f"{ACCOUNT} bigint, txn_count bigint, amount_mean double, avg_momentum double",
        "max_velocity bigint, model_version bigint, probability double, outcome string",
        *(f"{name} double" for name in CONTRIBUTION_COLUMNS),
    ]
)


class DecisionTracker:
    """Maintains a copy of the log and one decision per account. Batch 0 is the initial load."""

    def __init__(
        self, spark: SparkSession, registry_path: str, output_path: str, log_path: str
    ):
        self._spark = spark
        self._registry = Registry(spark, registry_path)
        self._output_path = output_path
        self._log_path = log_path
        by_account, by_id = (
            build_bucket_expr(spark, output_path, key) for key in (ACCOUNT, _ID)
        )
        self._many_buckets = (
            get_or_init_bucket_count(spark, output_path) > _MAX_OPEN_FILES
        )

        def open_table(name: str, schema: str, *key: str, part: str) -> UpsertTable:
            return UpsertTable(spark, f"{output_path}/{name}", schema, *key, part=part)

        self._log = open_table("log", _LOG_SCHEMA, ACCOUNT, _ID, part=by_account)
        self._bookings = open_table("bookings", _TXN_INDEX_SCHEMA, _ID, part=by_id)
        self.decisions = open_table(
            "decisions", _DECISION_SCHEMA, ACCOUNT, part=by_account
        )
        self.rejected = BatchTable(
            spark, f"{output_path}/rejected_lines", REJECTED_LINE_SCHEMA
        )

    def _changes(self, lines: DataFrame) -> DataFrame:
        """Return the latest non-stale line per id, plus tombstones for its previous accounts."""
        rank = F.struct("delivered_at", "file_name", "line_id").alias("rank")
        latest = F.max_by(F.struct(*TRANSACTION_COLUMNS, rank), rank).alias("latest")
        incoming = materialize(lines.groupBy(_ID).agg(latest).select("latest.*"))
        txn_index = self._bookings.read(incoming.select(_ID))
        stored = txn_index.selectExpr(
            _ID, f"struct({ACCOUNT}, rank) AS held"
        ).distinct()
        updates = incoming.join(stored, _ID, "left").filter(
            "held.rank IS NULL OR rank >= held.rank"
        )
        reassigned = updates.filter(
            f"held IS NOT NULL AND NOT held.{ACCOUNT} <=> {ACCOUNT}"
        )
        tombstones = reassigned.selectExpr(_ID, f"held.{ACCOUNT}", "true AS withdrawn")
        upserts = updates.drop("held").dropDuplicates([_ID])
        return upserts.unionByName(tombstones, allowMissingColumns=True)

    @scratch_scope()
    def _follow_log(
        self, batch_no: int, version: int, days: int, explanation: Column
    ) -> None:
        """Apply a committed log batch to the transaction index and the decisions table."""
        changes = self._log.changes(batch_no)

        def rescore() -> None:
            affected_accounts = materialize(changes.select(ACCOUNT).dropna().distinct())
            transactions = (
                self._log.versions(affected_accounts) if batch_no else changes
            )
            # Tombstones have a null timestamp, so they supersede rows without being counted.
            features = account_predictors(transactions, days, revision=BATCH_NO)
            # An account with no transactions left gets a null count, hiding its previous decision.
            features = affected_accounts.join(features, ACCOUNT, "left")
            decisions = account_decisions(features, explanation, version)
            self.decisions.upsert(
                batch_no, decisions.to(StructType.fromDDL(_DECISION_SCHEMA))
            )

        index_rows = changes.filter("withdrawn IS NULL").select(_ID, ACCOUNT, "rank")
        rebalance = batch_no > 0 or self._many_buckets
        reindex = partial(
            self._bookings.upsert, batch_no, index_rows.dropna(subset=_ID), rebalance
        )
        run_concurrently(
            self._spark,
            [reindex] if self.decisions.has(batch_no) else [reindex, rescore],
        )

    def _tasks_for(self, row_count: int) -> dict[str, str]:
        """Return scan and shuffle partition settings for a row count, in whole task waves."""
        parallelism = get_parallelism(self._spark)
        num_tasks = str(
            parallelism * max(1, ceil(row_count / ROWS_PER_TASK / parallelism))
        )
        return {
            SHUFFLE_PARTITIONS: num_tasks,
            "spark.sql.files.minPartitionNum": num_tasks,
        }

    def start(self, lines: DataFrame) -> StreamingQuery:
        """Load the champion, score the initial log once and start the ``CSV_DELIVERIES`` stream."""
        version, forest = self._registry.load_champion()
        explanation = explanation_expr(self._spark, {"": forest})
        champion = version, self._registry.widths()[version], explanation
        initial_log = read_with_schema(self._spark, "txn_log", self._log_path).drop(
            "loaded_at"
        )
        partition_conf = self._tasks_for(initial_log.count())
        with override_conf(self._spark, partition_conf | _UNSORTED_WRITE_CONF):
            self._log.upsert(0, initial_log, gather=self._many_buckets)
            self._follow_log(0, *champion)

        @scratch_scope()
        def process_batch(micro_batch_id: int, batch_df: DataFrame) -> None:
            batch_no = micro_batch_id + 1
            if not self._log.has(batch_no):
                parsed = materialize(parse_lines(with_line_ids(batch_df)))
                self.rejected.write(batch_no, rejected_lines(parsed))
                self._log.upsert(batch_no, self._changes(filter_accepted_lines(parsed)))
            self._follow_log(batch_no, *champion)

        with override_conf(self._spark, partition_conf):
            return start_foreach_batch(lines, process_batch, self._output_path)

    def read(self) -> DataFrame:
        """Return the decision and explanation for each account with a timestamped transaction."""
        return self.decisions.read().filter("txn_count IS NOT NULL").drop(BATCH_NO)
