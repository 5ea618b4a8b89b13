"""Helpers for expanding structs that are expensive to compute."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def expand_struct(struct: Column) -> Column:
    """Expand a struct's fields into columns, evaluating the struct exactly once per row.

    Catalyst inlines a regular projection into every filter that references it, which would repeat
    line parsing or model inference. A generator acts as an optimization barrier.
    """
    return F.inline(F.array(struct))
