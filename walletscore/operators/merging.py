"""Upsert delivered transactions, including corrections, into the transaction log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.numeric import nan_to_null
from walletscore.operators.skew import lookup_join
from walletscore.sources.tables import TRANSACTION_COLUMNS

_ID = "transaction_id"


def latest_versions(versions: DataFrame) -> DataFrame:
    """Deduplicate by id, keeping the latest delivery. The highest ``line_id`` wins ties.

    ``deliveries`` counts the input records per id. If the column already exists it is summed, so
    an earlier result can be merged with new records.
    """
    delivery_count = (
        F.col("deliveries") if "deliveries" in versions.columns else F.lit(1)
    )
    value_columns = [
        name for name in versions.columns if name not in (_ID, "deliveries")
    ]
    latest = F.max_by(F.struct(*value_columns), F.struct("delivered_at", "line_id"))
    return (
        versions.groupBy(_ID)
        .agg(latest.alias("latest"), F.sum(delivery_count).alias("deliveries"))
        .select(_ID, "latest.*", "deliveries")
    )


def upsert_transactions(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the log after upserting ``changes``, a materialized result of ``latest_versions``.

    A change replaces all rows with its id (``origin`` is ``updated``) or is added (``inserted``),
    with ``loaded_at`` set to its delivery time. Other rows are retained (``kept``), with NaN
    converted to null.
    """
    changed_ids = changes.select(_ID)
    unchanged = lookup_join(log, changed_ids, _ID, "left_anti").select(
        *(nan_to_null(log.schema[name]).alias(name) for name in TRANSACTION_COLUMNS),
        "loaded_at",
        F.lit("kept").alias("origin"),
    )
    existing_ids = lookup_join(
        log.select(_ID), changed_ids, _ID, "left_semi"
    ).distinct()
    upserted = changes.join(
        existing_ids.withColumn("known", F.lit(True)), _ID, "left"
    ).selectExpr(
        *TRANSACTION_COLUMNS,
        "delivered_at AS loaded_at",
        "if(known, 'updated', 'inserted') AS origin",
    )
    return unchanged.unionByName(upserted)
