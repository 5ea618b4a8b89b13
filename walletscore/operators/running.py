"""Running totals over groups that are too large for one task.

A window function processes each group in a single task. Here the rows are range-partitioned into
slices of roughly equal size instead. The window runs within each slice, and the totals of preceding
slices are then applied as offsets. Range boundaries are sampled, but they only affect load
balancing: every result is exact.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from walletscore.operators.skew import ROWS_PER_TASK
from walletscore.session import get_parallelism
from walletscore.sources.storage import materialize

MIN_SLICES = 8
MAX_SLICES = 131_072
_MIN_ROWS_PER_TASK = 20_000
_SAMPLED_ROWS_PER_SLICE = 60


def with_range_index(
    frame: DataFrame, value: str, cuts: Column, count: int, name: str
) -> DataFrame:
    """Add column ``name`` with the number of boundaries <= column ``value``, using binary search.

    ``cuts`` is an ascending array of ``count`` range boundaries.
    """
    indexed_df = frame.withColumns({"_cuts": cuts, name: F.lit(0)})
    for bit in reversed(range(count.bit_length())):
        reaches_boundary = f"get(_cuts, {name} + {2**bit - 1}) <= {value}"
        indexed_df = indexed_df.withColumn(
            name, F.expr(f"{name} + if({reaches_boundary}, {2**bit}, 0)")
        )
    # The explode blocks predicate pushdown, which would double a filter's size at each step.
    return indexed_df.withColumn(name, F.explode(F.array(name))).drop("_cuts")


def _with_sort_key(frame: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``_place``, a struct sort key that orders by the columns, ascending with nulls last.

    All fields are nullable to match the range boundaries, avoiding a cast in every comparison.
    """
    fields = (
        f"if({name} IS NULL, true, NULL) AS no_{name}, if(true, {name}, NULL) AS {name}"
        for name in order_by
    )
    return frame.withColumn("_place", F.expr(f"struct({', '.join(fields)})"))


def _sample_range_boundaries(
    keyed_df: DataFrame, rows: int, num_slices: int
) -> list[str]:
    """Return evenly spaced sort keys from a sample, as JSON. Only these reach the driver."""
    sample_size = num_slices * _SAMPLED_ROWS_PER_SLICE
    sample_df = keyed_df.sample(min(1.0, sample_size / max(rows, 1)), seed=0).select(
        "_place"
    )
    key_json = F.to_json(
        "_place", {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"}
    )
    partitioned_df = sample_df.repartitionByRange(
        ceil(sample_size / ROWS_PER_TASK), "_place"
    )
    # Give each partition its own offset, so small partitions get their share of boundaries.
    row_id = F.monotonically_increasing_id() + F.hash(F.spark_partition_id())
    numbered_df = partitioned_df.sortWithinPartitions("_place").withColumn(
        "_number", row_id
    )
    boundaries_df = numbered_df.filter(
        F.col("_number") % max(1, ceil(min(sample_size, rows) / num_slices)) == 0
    )
    return [
        boundary for (boundary,) in boundaries_df.select(key_json).take(2 * num_slices)
    ]


def with_slices(
    frame: DataFrame, order_by: Sequence[str], rows: int
) -> tuple[DataFrame, int]:
    """Add the range partition ID ``_slice``, and return the result with the number of slices.

    ``rows`` is the approximate row count.
    """
    parallel_tasks = min(
        get_parallelism(frame.sparkSession), rows // _MIN_ROWS_PER_TASK
    )
    target_slices = min(
        max(MIN_SLICES, parallel_tasks, ceil(rows / ROWS_PER_TASK)), MAX_SLICES
    )
    keyed_df = _with_sort_key(frame, order_by)
    boundaries = _sample_range_boundaries(keyed_df, rows, target_slices)
    if len(set(boundaries)) < len(boundaries):
        # A skewed key fills a whole slice. Materialize a unique tiebreaker so it can be split.
        numbered_df = materialize(
            frame.withColumn("_serial", F.monotonically_increasing_id())
        )
        keyed_df = _with_sort_key(numbered_df, [*order_by, "_serial"])
        boundaries = _sample_range_boundaries(keyed_df, rows, target_slices)
    array_type = ArrayType(keyed_df.schema["_place"].dataType)
    boundary_array = F.sort_array(
        F.from_json(F.lit(f"[{','.join(boundaries)}]"), array_type)
    )
    sliced_df = with_range_index(
        keyed_df, "_place", boundary_array, len(boundaries), "_slice"
    )
    return sliced_df.select(*frame.columns, "_slice"), len(boundaries) + 1


def _slice_offsets(
    sliced_df: DataFrame,
    keys: Sequence[str],
    sum_columns: Sequence[str],
    max_columns: Sequence[str],
) -> DataFrame:
    """Compute each slice's offsets: the sums and maxima over the preceding slices of its group.

    A boundary splits at most one group, so the result has at most ``2 * MAX_SLICES`` rows.
    """
    agg_fns = dict.fromkeys(sum_columns, F.sum) | dict.fromkeys(max_columns, F.max)
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sliced_df.groupBy(*keys, "_slice")
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()))
        .select(
            *keys,
            "_slice",
            F.count("*").over(preceding_window).alias("_earlier_slices"),
            *(
                agg_fn(name).over(preceding_window).alias(f"_carried_{name}")
                for name, agg_fn in agg_fns.items()
            ),
        )
        .filter("_earlier_slices > 0")
    )


def running_totals(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_columns: Sequence[str],
    max_columns: Sequence[str] = (),
    rows: int | None = None,
) -> DataFrame:
    """Replace ``sum_columns`` and ``max_columns`` with their running values within each group.

    Rows are sorted by ``order_by``, ascending with nulls last; ties accumulate one row at a time.
    Keys must not be null, and without keys the whole DataFrame is one group. Output partitions
    follow the sort order. ``rows`` is an approximate row count, which saves a pass. The input is
    scanned three times, so materialize it first if it is expensive to compute.
    """
    sliced_df, num_slices = with_slices(
        frame, [*keys, *order_by], frame.count() if rows is None else rows
    )
    running_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*map(F.asc_nulls_last, order_by))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = {name: F.sum(name).over(running_window) for name in sum_columns}
    local_totals |= {name: F.max(name).over(running_window) for name in max_columns}
    global_totals = {
        name: F.expr(f"coalesce({name} + _carried_{name}, {name}, _carried_{name})")
        for name in sum_columns
    }
    global_totals |= {
        name: F.greatest(name, f"_carried_{name}") for name in max_columns
    }
    return (
        sliced_df.repartitionById(num_slices, "_slice")
        .withColumns(local_totals)
        .join(
            F.broadcast(_slice_offsets(sliced_df, keys, sum_columns, max_columns)),
            ["_slice", *keys],
            "left",
        )
        .withColumns(global_totals)
        .select(*frame.columns)
    )


def with_row_numbers(
    frame: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    rows: int | None = None,
) -> DataFrame:
    """Add a consecutive, 1-based ``row_no`` within each group. Scales to groups of any size."""
    ones_df = frame.withColumn("row_no", F.expr("1L"))
    return running_totals(ones_df, keys, order_by, ["row_no"], rows=rows)
