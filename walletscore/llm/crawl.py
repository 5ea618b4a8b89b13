"""Job that extracts text documents from web crawl archives (WARC)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.llm.html_text import extract_main_text
from walletscore.llm.tables import stored
from walletscore.llm.url_filter import BLOCK, host_of, classify_urls
from walletscore.llm.warc import read_archives
from walletscore.operators.skew import lookup_join
from walletscore.sources.storage import scratch_scope, write_table


def extract_documents(
    archives_path: str, url_rules: DataFrame, output_path: str
) -> DataFrame:
    """Extract, write and return the main text of each archived response the URL rules allow.

    In the ``documents`` table, ``doc_id`` is a hash of the record id, ``source`` is the host and
    ``lang`` is null. Revisit records (duplicate responses) and pages without main text are dropped.
    Unreadable frames are written to ``damaged_records`` with their file, offset and error.
    """
    with scratch_scope():
        records = stored(
            read_archives(url_rules.sparkSession, archives_path)
            .filter("record_type = 'response' OR error IS NOT NULL")
            .withColumns({"page_id": F.xxhash64("record_id"), "html": F.col("payload")})
            .select("file", "offset", "error", "page_id", "url", "html")
        )
        corrupt_records = records.filter("error IS NOT NULL").select(
            "file", "offset", "error"
        )
        write_table(corrupt_records, f"{output_path}/damaged_records")

        pages = records.filter("error IS NULL")
        blocked_ids = (
            classify_urls(pages, url_rules)
            .filter(F.col("verdict") == BLOCK)
            .select("page_id")
        )
        allowed_pages = lookup_join(
            pages, stored(blocked_ids.distinct()), "page_id", "left_anti"
        )
        documents = extract_main_text(allowed_pages).select(
            F.col("page_id").alias("doc_id"),
            "text",
            F.lit(None).cast("string").alias("lang"),
            host_of(F.col("url")).alias("source"),
            F.length("text").cast("long").alias("n_chars"),
        )
        return write_table(documents.filter("n_chars > 0"), f"{output_path}/documents")
