"""Read corpus tables and materialize intermediate results to shared storage."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.session import override_conf
from walletscore.sources.storage import new_scratch_path, scratch_scope, write_table
from walletscore.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_LOW_DISK_USAGE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``pages`` or ``embeddings`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string and replace nulls with empty strings, preserving its name."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit("")).alias(col_name)


def as_id(col_name: str) -> Column:
    """Cast an integer key column to bigint, preserving its name."""
    return F.col(col_name).cast("long").alias(col_name)


def materialize_result(
    build_fn: Callable[[], DataFrame], spark: SparkSession
) -> DataFrame:
    """Write the DataFrame returned by ``build_fn`` to shared storage and read it back.

    Its shuffle files and any scratch tables written by ``build_fn`` are cleaned up.
    """
    path = new_scratch_path(spark)
    with scratch_scope():
        df = build_fn()
        with override_conf(spark, _LOW_DISK_USAGE_CONF):
            return write_table(df, path)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage. The result survives executor loss."""
    return materialize_result(lambda: df, df.sparkSession)
