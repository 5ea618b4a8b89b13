"""Mix data sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at
``max_epochs`` passes over its data. The excess from capped sources is redistributed to the others
by weight until no source exceeds its cap. Every document is then repeated once per full epoch in
its source's target, and a seeded sample gets one extra copy to cover the fractional epoch.

Only ids and sizes are shuffled. The result is a sampling plan with one row per source, which is
joined to the documents to determine their number of copies.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.llm.tables import as_id, text_or_empty, stored
from walletscore.operators.running import running_totals, with_row_numbers
from walletscore.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WEIGHT_SCHEMA = "source string, weight double"


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("key")


def _sampling_columns(seed: int) -> list[Column]:
    """Return columns for a document's source key, word count and seeded sampling hash."""
    word_count = F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    sampling_hash = F.xxhash64(F.lit(seed), as_id("doc_id"))
    return [_source_key(), word_count.alias("size"), sampling_hash.alias("draw")]


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = stored(docs.select(F.col("source").cast("string")).distinct())
    weight_index = ((F.col("row_no") - 1) % len(weights)).cast("int")
    weight = F.get(F.lit([float(weight) for weight in weights]), weight_index)
    return with_row_numbers(sources, [], ["source"]).select(
        "source", weight.alias("weight")
    )


def water_fill(
    sources: DataFrame, budget_fraction: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` to a DataFrame with ``source_size`` and ``weight`` columns.

    The targets sum to ``budget_fraction`` of the total size, or to the sum of the caps if smaller.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    cap = size * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget, uncapped_weight = sources.agg(
            F.sum(size) * float(budget_fraction)
            - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return sources.withColumn("target", F.least(cap, weight * level))
        level = remaining_budget / uncapped_weight


def _build_sampling_plan(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last_draw``, the hash cutoff for an extra copy.

    Documents are selected in ``draw`` order as long as each brings the source closer to its target.
    The running total is computed in slices, so no source has to fit in a single task.
    """
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    quotas = targets.withColumn("epochs", full_epochs)
    sizes_by_hash = doc_sizes.groupBy("key", "draw").agg(F.sum("size").alias("size"))
    cumulative_sizes = running_totals(
        sizes_by_hash.selectExpr("*", "size AS so_far"), ["key"], ["draw"], ["so_far"]
    )
    is_closer_to_target = F.expr("so_far - size / 2 < target - epochs * source_size")
    return (
        lookup_join(cumulative_sizes, quotas, "key", "inner")
        .groupBy("key", "source_size", "target", "epochs")
        .agg(F.max(F.when(is_closer_to_target, F.col("draw"))).alias("last_draw"))
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``doc_id``, ``source`` and ``text`` appears in the mix.

    Each output row has the input row as a ``document`` struct (to avoid column name collisions),
    its ``size`` in words, its source's ``source_size`` and ``target``, and its ``copies``. Each
    source's word count is within half a document of its target. Results are deterministic per seed.

    Null text counts as zero words, and a null source is treated as a separate source. Sources that
    are missing from ``weights`` or lack a finite positive weight get no copies; duplicate weight
    entries are summed. Rows of a source that share a ``doc_id``, including null, are all counted
    and get the same number of copies.
    """
    if budget_fraction < 0 or max_epochs <= 0:
        raise ValueError(
            "the budget may not be negative, and max_epochs must be positive"
        )
    doc_sizes = stored(docs.select(*_sampling_columns(seed)))
    valid_weights = weights.filter("weight > 0 AND weight < double('inf')")
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = stored(
        source_sizes.join(source_weights, "key", "left").fillna(0.0, ["weight"])
    )
    sampling_plan = stored(
        _build_sampling_plan(
            doc_sizes, water_fill(sources, budget_fraction, max_epochs)
        )
    )
    keyed_docs = docs.select(F.struct("*").alias("document"), *_sampling_columns(seed))
    num_copies = F.expr("epochs + if(draw <= last_draw, 1, 0)")
    return lookup_join(keyed_docs, sampling_plan, "key", "left").select(
        "document", "size", "source_size", "target", num_copies.alias("copies")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Repeat each document in a ``plan_mix`` result ``copies`` times, with its original schema."""
    repeated = F.array_repeat("document", F.col("copies").cast("int"))
    return plan.select(F.inline(repeated))
