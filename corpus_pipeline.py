"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the labelled documents used to
train the quality model. All stages except the last return the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from walletscore.llm import mixing, quality, queries, repeats, weighted_minhash
from walletscore.llm.tables import DOCUMENT_COLUMNS, read_corpus_table, stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as an empty string."""
    model = queries.train_quality_model(spark, sf_dir)
    return quality.filter_by_quality(docs.select(*DOCUMENT_COLUMNS), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate class. Rows with a null id are always kept."""
    classes_df = weighted_minhash.find_duplicate_classes(docs)
    return weighted_minhash.deduplicate_by_class(
        docs.select(*DOCUMENT_COLUMNS), classes_df
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each repeated passage only in its first document, dropping documents left empty."""
    return repeats.deduplicate_substrings(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights. Copies keep their id."""
    return mixing.apply_mix_plan(
        queries.plan_weighted_mix(docs.select(*DOCUMENT_COLUMNS))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and return the pieces of the packed sequences."""
    return queries.pack_training_documents(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
