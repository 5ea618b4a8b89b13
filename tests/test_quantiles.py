from fractions import Fraction
from math import inf, isfinite, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.building import make_df
from walletscore.operators.quantiles import (
    Quartiles,
    equal_count_edges,
    exact_quantiles,
    exact_quartiles,
    order_statistics,
)


def make_double_column_df(spark, values):
    return make_df(spark, "x double", [(value,) for value in values])


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(st.lists(st.one_of(st.none(), st.floats()), max_size=40))
def test_order_statistics_match_sorted_finite_values(spark, values):
    sorted_values = sorted(
        value for value in values if value is not None and isfinite(value)
    )
    expected = (
        {"x": (len(sorted_values), dict(enumerate(sorted_values)))}
        if sorted_values
        else {}
    )
    assert (
        order_statistics(make_double_column_df(spark, values), ["x"], range) == expected
    )


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(0)
    columns = {
        "long_tail": rng.lognormal(0, 6, 20_001) * rng.choice([-1, 1], 20_001),
        "one_value_dominates": np.where(
            rng.random(20_001) < 0.4, 2.5, rng.normal(2.5, 1e-3, 20_001)
        ),
        "adjacent_doubles": np.append(1 + np.arange(20_000) * 2.0**-52, 1.001),
    }
    df = make_df(spark, " double, ".join(columns) + " double", zip(*columns.values()))
    probabilities = [Fraction(k, 7) for k in range(8)]
    actual = exact_quantiles(df.repartition(5), list(columns), probabilities)
    for name, values in columns.items():
        assert actual[name] == pytest.approx(
            np.quantile(values, np.array(probabilities, float)), rel=1e-12
        )


def test_decile_edges_are_not_interpolated(spark):
    edges = equal_count_edges(
        make_double_column_df(spark, [3, 1, 2, nan, inf, None]), ["x"], 10
    )
    assert edges == {"x": [1, 1, 1, 2, 2, 2, 3, 3, 3]}


def test_quartiles_are_none_when_all_values_are_missing(spark):
    assert exact_quartiles(make_double_column_df(spark, [None, nan]), ["x"]) == {
        "x": None
    }


def test_iqr_fences_for_monetary_values_have_no_rounding_error():
    assert Quartiles.of(0.1, 0.2, 0.3) == Quartiles(0.1, 0.2, 0.3, -0.2, 0.6)
