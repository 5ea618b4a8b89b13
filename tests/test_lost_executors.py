"""Results must be recomputable after executor loss, without relying on executor-local state."""

import pytest

from tests.comparing import assert_same_rows
from walletscore.plans import features, labels, training


def simulate_executor_loss(spark) -> None:
    """Remove all shuffle output and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "analysis",
    [
        features.trailing_window_features,
        features.applicant_features_as_of,
        labels.kmeans_segments,
        training.stratified_split,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, odd_book, analysis):
    result_df = analysis(spark, odd_book)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)
