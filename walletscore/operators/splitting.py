"""Exact, reproducible stratified splits and class weights.

Rows are ordered by a seeded hash of their key, so assignments do not depend on row order or file
layout, and an account usually stays in the same split as the data grows. The input is scanned
several times, so materialize it first if it is expensive to compute.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import nested_literal
from walletscore.operators.running import with_row_numbers
from walletscore.vocabulary import ACCOUNT, DEFAULT_SEED, LABEL

TEST_SHARE = Fraction(1, 5)
CLASSES = (0, 1)


def class_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each non-empty class."""
    count_exprs = (F.count_if(F.col(LABEL) == label) for label in CLASSES)
    total, *sizes = df.agg(F.count("*"), *count_exprs).first()
    if sum(sizes) != total:
        raise ValueError(f"{LABEL} must be 0 or 1 on every row")
    return {label: size for label, size in zip(CLASSES, sizes, strict=True) if size}


def lookup_by_class(values: Mapping[int, float], data_type: str) -> Column:
    """Map each row's class label to its entry in ``values``."""
    return F.get(
        nested_literal([values.get(label) for label in CLASSES], f"array<{data_type}>"),
        LABEL,
    )


def holdout_quotas(
    sizes: Mapping[int, int], test_share: Fraction = TEST_SHARE
) -> dict[int, int]:
    """Allocate ``ceil(test_share * n)`` test rows across classes.

    Uses the largest remainder method, breaking ties by lowest label.
    """
    singleton_labels = [label for label, size in sizes.items() if size < 2]
    if singleton_labels:
        raise ValueError(
            f"class {singleton_labels[0]} has only one row, so it cannot be on both sides"
        )
    total = sum(sizes.values())
    n_test = ceil(test_share * total)
    quotas = {label: n_test * size // total for label, size in sizes.items()}
    by_remainder = sorted(
        sizes, key=lambda label: (-(n_test * sizes[label] % total), label)
    )
    for label in by_remainder[: n_test - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def _shuffle_within_class(
    df: DataFrame, seed: int, row_count: int | None, key: Sequence[str] = (ACCOUNT,)
) -> DataFrame:
    hashed_df = df.withColumn("draw", F.xxhash64(F.lit(seed), *key))
    return with_row_numbers(hashed_df, [LABEL], ["draw", *key], row_count).drop("draw")


def with_split(
    df: DataFrame,
    seed: int = DEFAULT_SEED,
    test_share: Fraction = TEST_SHARE,
    key: Sequence[str] = (ACCOUNT,),
) -> DataFrame:
    """Add ``split`` (``train`` or ``test``) and the per-class test size ``class_test_rows``."""
    sizes = class_sizes(df)
    quotas = holdout_quotas(sizes, test_share)
    return (
        _shuffle_within_class(df, seed, sum(sizes.values()), key)
        .withColumn("class_test_rows", lookup_by_class(quotas, "bigint"))
        .withColumn("split", F.expr("if(row_no <= class_test_rows, 'test', 'train')"))
        .drop("row_no")
    )


def with_folds(df: DataFrame, n_folds: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add a zero-based ``fold`` index. Within each class, fold sizes differ by at most one."""
    shuffled_df = _shuffle_within_class(df, seed, None)
    return shuffled_df.withColumn(
        "fold", F.expr(f"int((row_no - 1) % {n_folds})")
    ).drop("row_no")


def balanced_weights(sizes: Mapping[int, int]) -> dict[int, float]:
    """Return row weights that give each class equal total weight, summing to the row count."""
    return {
        label: sum(sizes.values()) / (len(sizes) * size)
        for label, size in sizes.items()
    }


def with_balanced_weights(df: DataFrame) -> DataFrame:
    """Add each row's balanced class ``weight``."""
    return df.withColumn(
        "weight", lookup_by_class(balanced_weights(class_sizes(df)), "double")
    )
