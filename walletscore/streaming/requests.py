"""Streaming jobs for scoring requests: the scoring service and its hourly monitor."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from walletscore.operators.explanations import RESPONSE_SCHEMA, responses
from walletscore.operators.monitoring import HOURLY_SCHEMA, summarise_hourly_decisions
from walletscore.operators.scoring import (
    CONTRIBUTION_COLUMNS,
    format_for_serving,
    with_explanation,
    with_version,
)
from walletscore.session import run_concurrently
from walletscore.sources.audit import AUDIT_CSV_OPTIONS, AUDIT_SCHEMA, read_audit
from walletscore.sources.batches import BatchTable
from walletscore.sources.registry import Registry
from walletscore.sources.requests import rejected_requests, validate_bodies
from walletscore.sources.tables import SCHEMAS
from walletscore.sources.upserts import BATCH_NO, UpsertTable
from walletscore.streaming.sinks import start_foreach_batch
from walletscore.vocabulary import LABEL, REQUEST_FIELDS

_TRACED_SCHEMA = f"{AUDIT_SCHEMA}, request_id bigint, model_version bigint"
_REJECTED_SCHEMA = f"{SCHEMAS['score_requests']}, errors string"
_DECISION_SCHEMA = ", ".join(
    [
        f"{_REJECTED_SCHEMA}, accepted boolean, model_version bigint, {LABEL} int",
        "outcome string, logged_at timestamp",
        *(
            f"{name} double"
            for name in (*REQUEST_FIELDS, "probability", *CONTRIBUTION_COLUMNS)
        ),
    ]
)


def deduplicate_request_stream(requests: DataFrame) -> DataFrame:
    """Validate a stream of raw requests and deduplicate by ID, however late duplicates arrive.

    Streaming deduplication has no map-side step, so a client that resends one request in a loop
    would overload one task. Duplicates within an Arrow batch are therefore dropped before the
    shuffle. Validation removes accepted request bodies, so they are not sent to Python or shuffled.
    """

    def deduplicate_arrow_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["request_id"].to_numpy(), return_index=True
            )
            yield (
                batch
                if len(first_indices) == batch.num_rows
                else batch.take(first_indices)
            )

    validated = validate_bodies(requests)
    return validated.mapInArrow(
        deduplicate_arrow_batches, validated.schema
    ).dropDuplicates(["request_id"])


class ScoringService:
    """Responds to each request exactly once and logs decisions to an audit trail jobs can share.

    The champion model is loaded when the stream starts, so picking up a new one requires a restart.
    Audit rows include ``logged_at``, which defaults to the decision time. If ``traced`` is set,
    the request ID and model version are appended to each row. The audit trail must be on the same
    file system as the output.
    """

    def __init__(
        self,
        spark: SparkSession,
        registry_path: str,
        output_path: str,
        audit_path: str | None = None,
        logged_at: Column | None = None,
        traced: bool = False,
    ):
        self._spark = spark
        self._registry = Registry(spark, registry_path)
        self._output_path = output_path
        self._audit_path = audit_path or f"{output_path}/audit"
        self._logged_at = F.current_timestamp() if logged_at is None else logged_at
        self._decisions = BatchTable(
            spark, f"{output_path}/decisions", _DECISION_SCHEMA
        )
        audit_table_args = (
            _TRACED_SCHEMA if traced else AUDIT_SCHEMA,
            "csv",
            AUDIT_CSV_OPTIONS,
        )
        self._staged = BatchTable(
            spark, f"{output_path}/staged_audit", *audit_table_args
        )
        self.responses = BatchTable(
            spark, f"{output_path}/responses", RESPONSE_SCHEMA, "json"
        )
        self.rejected = BatchTable(
            spark, f"{output_path}/rejected_requests", _REJECTED_SCHEMA
        )

    def _audit(self, batch_id: int, accepted_df: DataFrame) -> None:
        self._staged.write(
            batch_id, accepted_df.to(StructType.fromDDL(self._staged.schema))
        )
        self._staged.publish(batch_id, self._audit_path)

    def _write(self, batch_id: int, batch_df: DataFrame) -> None:
        """Write the decisions, then derive every output from the stored rows.

        This keeps responses and audit rows consistent even if the champion changes after a crash.
        """
        self._decisions.write(
            batch_id, batch_df.withColumn("logged_at", self._logged_at)
        )
        decisions = self._decisions.read([batch_id])
        write_tasks = [
            lambda: self._audit(batch_id, decisions.filter("accepted")),
            lambda: self.responses.write(batch_id, responses(decisions)),
            lambda: self.rejected.write(batch_id, rejected_requests(decisions)),
        ]
        run_concurrently(self._spark, write_tasks)

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Load the champion and start scoring a stream of raw requests. Fail if none exists."""
        version, forest = self._registry.load_champion()
        scored = format_for_serving(
            with_explanation(deduplicate_request_stream(requests), forest)
        )
        decisions = with_version(scored, version).to(
            StructType.fromDDL(_DECISION_SCHEMA)
        )
        return start_foreach_batch(
            decisions, self._write, self._output_path, self._decisions.has
        )

    def read(self) -> DataFrame:
        """Return the audit trail, or an empty DataFrame before this service's first batch."""
        if self._staged.last_batch() is None:
            return self._staged.read()
        return read_audit(self._spark, self._audit_path, self._staged.schema)


class DecisionMonitor:
    """Maintains an hourly table of request volume, rejections, denials and mean risk."""

    def __init__(self, spark: SparkSession, registry_path: str, output_path: str):
        self._registry = Registry(spark, registry_path)
        self._output_path = output_path
        self._hours = UpsertTable(
            spark, f"{output_path}/hours", HOURLY_SCHEMA, "hour_start"
        )

    def start(self, requests: DataFrame) -> StreamingQuery:
        """Load the champion and start monitoring a stream of raw requests."""
        _, forest = self._registry.load_champion()
        metrics = summarise_hourly_decisions(
            deduplicate_request_stream(requests), forest
        )
        return start_foreach_batch(
            metrics, self._hours.upsert, self._output_path, self._hours.has
        )

    def read(self) -> DataFrame:
        """Return one row per hour. A late request updates the hour in which it was received."""
        return self._hours.read().drop(BATCH_NO)
