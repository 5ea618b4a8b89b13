"""Synthetic text and small document DataFrames for testing the corpus operators."""

from random import Random

from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ré si tö ul va we xi zo".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random pseudo-words. Texts from different seeds share no long substring."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, word: str) -> str:
    words = text.split()
    words[index] = word
    return " ".join(words)


def documents(
    spark: SparkSession, rows: list[tuple], extra_columns: str = ""
) -> DataFrame:
    """Build a ``(doc_id, text)`` DataFrame, with optional dummy columns to test name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr(
        "*", *(f"'extra' AS `{name}`" for name in extra_columns.split())
    )
