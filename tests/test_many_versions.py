"""Reports over all model versions load forests in bounded batches without changing results."""

import pytest

from tests.comparing import assert_same_rows
from walletscore.plans import decisions, governance
from walletscore.sources.registry import MAX_CONCURRENT_FORESTS_CONF, Registry


@pytest.mark.parametrize(
    "analysis",
    [
        governance.run_metrics_record,
        governance.approx_roc_auc,
        governance.audit_replay,
        decisions.approx_shapley_importance,
    ],
)
def test_loading_forests_in_batches_preserves_results(
    spark, small_book, configure, monkeypatch, analysis
):
    expected = analysis(spark, small_book).toArrow()
    batch_sizes = []
    original_load = Registry.load_forests

    def load_and_count(registry, versions):
        batch_sizes.append(len(versions))
        return original_load(registry, versions)

    monkeypatch.setattr(Registry, "load_forests", load_and_count)
    configure(MAX_CONCURRENT_FORESTS_CONF, 2)
    assert_same_rows(analysis(spark, small_book).toArrow(), expected)
    assert len(batch_sizes) > 1 and max(batch_sizes) == 2
