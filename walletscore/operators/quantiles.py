"""Exact quantiles without sorting or shuffling the values.

Spark's exact ``percentile`` collects every distinct value in one buffer. Here the first pass builds
a log-scale histogram, and each later pass subdivides only the bins that contain a target position,
until that position is a bin's minimum or maximum. Each pass uses map-side aggregation and returns
histograms of bounded size. Two or three passes are enough for billions of values.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from math import ceil, floor
from sys import float_info

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletscore.functions.constants import create_literal_df
from walletscore.functions.numeric import unpivot_finite_values

# 64 bins per factor of e. Doubles lie between e^-745 and e^710, so there are under 190,000 bins.
_BAND = (
    "CASE WHEN x = 0 THEN 0 ELSE int(signum(x) * floor((ln(abs(x)) + 750) * 64)) END"
)

# Total bins per refinement pass, divided among the unresolved brackets.
_BINS_PER_PASS = 2**17

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
IQR_MULTIPLIER = Fraction(3, 2)


@dataclass(frozen=True)
class _Bracket:
    """A closed interval of one column's values."""

    name: str
    low: float
    high: float


@dataclass(frozen=True)
class _Histogram:
    """The count, minimum and maximum of each non-empty bin, in ascending bin order."""

    counts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def locate(self, position: int) -> tuple[float, float, int]:
        """Return bounds on the value at a sorted position, and its offset within its bin."""
        cumulative_counts = self.counts.cumsum()
        bin_index = int(cumulative_counts.searchsorted(position, "right"))
        offset = int(position - cumulative_counts[bin_index] + self.counts[bin_index])
        low = float(self.lows[bin_index])
        high = float(self.highs[bin_index])
        if offset == 0:
            high = low
        elif offset == self.counts[bin_index] - 1:
            low = high
        return low, high, offset


def _collect_histograms(
    values_df: DataFrame, group_key: str, bin_sql: str
) -> dict[int, _Histogram]:
    table = (
        values_df.groupBy(group_key, F.expr(bin_sql).alias("bin"))
        .agg(F.count("*"), F.min("x"), F.max("x"))
        .toArrow()
        .sort_by("bin")
        .drop_columns("bin")
    )
    group_ids, *bin_stats = (column.to_numpy() for column in table.columns)
    return {
        int(group_id): _Histogram(
            *(column[group_ids == group_id] for column in bin_stats)
        )
        for group_id in np.unique(group_ids)
    }


def _refine_brackets(
    df: DataFrame, brackets: Sequence[_Bracket]
) -> dict[_Bracket, _Histogram]:
    """Split brackets into equal-width bins. There is at most one bracket per target position."""
    columns = sorted({bracket.name for bracket in brackets})
    rows = [
        {
            "bracket": i,
            "series": columns.index(bracket.name),
            "low": bracket.low,
            "high": bracket.high,
        }
        for i, bracket in enumerate(brackets)
    ]
    schema = "bracket int, series int, low double, high double"
    ranges_df = F.broadcast(create_literal_df(df.sparkSession, rows, schema))
    in_range_df = (
        unpivot_finite_values(df, columns)
        .join(ranges_df, "series")
        .filter("x BETWEEN low AND high")
    )
    num_bins = max(2, _BINS_PER_PASS // len(brackets))
    histograms = _collect_histograms(
        in_range_df, "bracket", f"int((x - low) / (high - low) * {num_bins})"
    )
    return {bracket: histograms[i] for i, bracket in enumerate(brackets)}


def order_statistics(
    df: DataFrame, columns: Sequence[str], get_positions: Callable[[int], Iterable[int]]
) -> dict[str, tuple[int, dict[int, float]]]:
    """Return the finite-value count and requested order statistics of each column that has any.

    ``get_positions`` maps a column's count to the zero-based sorted positions to look up. The
    input is scanned several times, so materialize it first if it is expensive to compute.
    """
    if not columns:
        return {}
    results, searches = {}, {}
    for column_index, histogram in _collect_histograms(
        unpivot_finite_values(df, columns), "series", _BAND
    ).items():
        name = columns[column_index]
        count = int(histogram.counts.sum())
        results[name] = (count, {})
        for position in get_positions(count):
            low, high, offset = histogram.locate(position)
            searches[name, position] = (_Bracket(name, low, high), offset)

    while unresolved_brackets := {b for b, _ in searches.values() if b.low < b.high}:
        histograms = _refine_brackets(df, list(unresolved_brackets))
        for target, (bracket, offset) in searches.items():
            if bracket in histograms:
                low, high, offset = histograms[bracket].locate(offset)
                searches[target] = (_Bracket(bracket.name, low, high), offset)

    for (name, position), (bracket, _) in searches.items():
        results[name][1][position] = bracket.low
    return results


def to_decimal_fraction(value: float) -> Fraction:
    """Convert a float's decimal representation to a fraction, keeping monetary arithmetic exact."""
    return Fraction(repr(value))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Return quantiles of each column with finite values, interpolated at position ``p(n - 1)``."""

    def get_adjacent_positions(count: int) -> set[int]:
        return {
            round_fn(p * (count - 1))
            for p in probabilities
            for round_fn in (floor, ceil)
        }

    def interpolate(position: Fraction, sorted_values: dict[int, float]) -> float:
        lower, upper = (
            to_decimal_fraction(sorted_values[round_fn(position)])
            for round_fn in (floor, ceil)
        )
        return float(lower + (upper - lower) * (position % 1))

    return {
        name: [interpolate(p * (count - 1), sorted_values) for p in probabilities]
        for name, (count, sorted_values) in order_statistics(
            df, columns, get_adjacent_positions
        ).items()
    }


def equal_count_edges(
    df: DataFrame, columns: Sequence[str], num_bins: int, num_tail_bins: int = 0
) -> dict[str, list[float]]:
    """Return each column's inner bin edges: its ``ceil(k n / num_bins)``-th smallest values.

    There are ``num_bins - 1`` equal-frequency edges, plus ``num_tail_bins`` extra edges that each
    split off the lower two fifths of the top bin.
    """
    probabilities = [Fraction(k, num_bins) for k in range(1, num_bins)]
    probabilities += [
        1 - Fraction(3, 5) ** k / num_bins for k in range(1, num_tail_bins + 1)
    ]

    def get_edge_positions(count: int) -> list[int]:
        return [ceil(p * count) - 1 for p in probabilities]

    edges = {name: [] for name in columns}
    for name, (count, sorted_values) in order_statistics(
        df, columns, get_edge_positions
    ).items():
        edges[name] = [
            sorted_values[position] for position in get_edge_positions(count)
        ]
    return edges


@dataclass(frozen=True)
class Quartiles:
    """A column's quartiles and Tukey's fences, 1.5 interquartile ranges below Q1 and above Q3."""

    q1: float
    median: float
    q3: float
    lower_fence: float
    upper_fence: float

    @classmethod
    def of(cls, q1: float, median: float, q3: float) -> "Quartiles":
        low = to_decimal_fraction(q1)
        high = to_decimal_fraction(q3)
        margin = IQR_MULTIPLIER * (high - low)
        fences = max(low - margin, -float_info.max), min(high + margin, float_info.max)
        return cls(q1, median, q3, *map(float, fences))


def exact_quartiles(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, Quartiles | None]:
    """Return each column's exact quartiles and fences, or None if it has no finite values."""
    quantiles = exact_quantiles(df, columns, QUARTILES)
    return {
        name: Quartiles.of(*quantiles[name]) if name in quantiles else None
        for name in columns
    }
