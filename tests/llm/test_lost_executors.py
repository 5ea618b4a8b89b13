"""Test that results are deterministic when shuffle output is lost or input rows are reordered."""

from collections import Counter

import pytest

from tests.llm.corpus import documents, generate_text
from tests.test_lost_executors import simulate_executor_loss
from walletscore.llm.queries import pack_training_documents
from walletscore.llm.repeats import deduplicate_substrings


@pytest.mark.parametrize("operator", [deduplicate_substrings, pack_training_documents])
def test_results_are_deterministic_after_executor_loss_and_reordering(spark, operator):
    rows = [
        (i, f"{generate_text(i, 100)} {generate_text(1000 + i % 7, 40)}")
        for i in range(60)
    ]
    result_df = operator(documents(spark, rows).coalesce(1))
    expected = Counter(result_df.collect())
    simulate_executor_loss(spark)
    assert Counter(result_df.collect()) == expected
    assert (
        Counter(operator(documents(spark, rows[::-1]).coalesce(1)).collect())
        == expected
    )
