"""Properties of the jobs: partitioning does not change results, counts add up, plans stay in the JVM."""

import pytest
from pyspark.sql import functions as F

from basketlens.operators import lifetime as L
from basketlens.operators import rfm as R
from basketlens.plans import value as V
from basketlens.sources.files import load
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_segmentation_does_not_depend_on_partitioning(spark, folder):
    lines = load(spark, data_dir(folder), "invoice_lines")
    results = []
    for parts in (1, 7, 29):
        segments = R.rfm_segments(lines.repartition(parts)).toPandas().sort_values("customer_id")
        results.append(segments.reset_index(drop=True))
    exact = [c for c in results[0].columns if c != "monetary"]
    for other in results[1:]:
        # Scores, codes and segments agree exactly; a double sum depends on the order of its terms.
        assert other[exact].equals(results[0][exact])
        assert other["monetary"].to_numpy() == pytest.approx(results[0]["monetary"].to_numpy(), rel=1e-9)


def test_segment_counts_add_up_to_paying_customers(spark):
    lines = load(spark, data_dir("sf0.01"), "invoice_lines")
    segments = R.rfm_segments(lines)
    paying = R.paying_customers(R.rfm_metrics(R.clean_for_rfm(lines))).count()
    summary = R.segment_summary(segments).agg(F.sum("customers")).first()[0]
    assert summary == paying == segments.select("customer_id").distinct().count()


def test_segmentation_plan_has_no_python_and_no_window(spark):
    plan = _plan(R.rfm_segments(load(spark, data_dir("sf0.001"), "invoice_lines")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Window" not in plan


def test_value_plan_has_no_row_python_and_no_window(spark):
    summary = L.lifetime_summary(load(spark, data_dir("sf0.001"), "invoice_lines"))
    plan = _plan(V.score_summary(summary))
    # Only the forecast series runs in Python, as an Arrow-batched pandas UDF.
    assert "BatchEvalPython" not in plan
    assert "Window" not in plan
