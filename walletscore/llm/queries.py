"""Corpus analysis queries. Each takes a session and a data directory and returns a DataFrame."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from walletscore.llm import (
    html_text,
    mixing,
    packing,
    quality,
    repeats,
    url_filter,
    vector_search,
    weighted_minhash,
)
from walletscore.llm.additive import AdditiveModel
from walletscore.llm.tables import as_id, read_corpus_table

SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def _is_holdout() -> Column:
    """Flag the 25% holdout split, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the labelled documents, excluding the holdout split."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return quality.fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a corpus-sized data mix, assigning source weights 1, 2, 3 round-robin."""
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_training_documents(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents with the word tokenizer, loaded from ``$TOKENIZER_DIR`` by default."""
    base_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.pack_documents(
        docs, os.path.join(base_dir, TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    return plan_weighted_mix(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 other embeddings by inner product for every 50th ``vec_id``."""
    vectors = vector_search.quantize(read_corpus_table(spark, data_dir, "embeddings"))
    index = vector_search.build_index(vectors)
    return vector_search.top_inner_products(
        index, vectors.filter("vec_id % 50 = 0"), k=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing passages of 50+ bytes found in an earlier one."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).selectExpr(
        "rest.doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, keyed by its minimum id."""
    return weighted_minhash.find_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality.quality_score(train_quality_model(spark, data_dir))
    return (
        read_corpus_table(spark, data_dir, "documents")
        .select(as_id("doc_id"), _is_holdout().alias("held_out"), score.alias("score"))
        .withColumn(
            "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the URL rule that determined it."""
    rules = spark.createDataFrame(URL_RULES, url_filter.RULE_SCHEMA)
    return url_filter.classify_urls(read_corpus_table(spark, data_dir, "pages"), rules)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, stripping navigation, ads, comments and markup."""
    texts = html_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the training sequences, with a checksum."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_training_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
