"""Segmentation jobs without a single SQL statement: monthly re-segmentation and sketch-based scores."""

import math

import numpy as np
import pandas as pd
import pytest

from basketlens.plans import segmentation as SG
from basketlens.plans.sql_common import RFM_LINES_SQL, rfm_metrics_sql, rfm_segmentation_sql
from tests.conftest import data_dir
from tests.frames import duck


def _bin(r, n, k=5):
    return 1 if n == 1 else max(1, math.ceil(k * (r - 1) / (n - 1)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_counts_match_per_date_segmentation(spark, folder):
    tables = data_dir(folder)
    got = SG.monthly_segment_counts(spark, tables, first_month="2024-01-01", months=6).toPandas()
    con = duck(tables)
    for d in SG.month_starts("2024-01-01", 6):
        lines = f"SELECT * FROM ({RFM_LINES_SQL}) WHERE invoice_date < TIMESTAMP '{d}'"
        metrics = con.execute(f"SELECT * FROM ({rfm_metrics_sql(d, lines)}) WHERE monetary > 0").df()
        dup = False
        for col in ("recency", "monetary"):
            edges = np.quantile(metrics[col].astype(float), [i / 5 for i in range(6)]) if len(metrics) else []
            dup = dup or (len(metrics) > 1 and len(set(edges)) < len(edges))
        mine = got[pd.to_datetime(got.as_of) == pd.Timestamp(d)]
        if dup:
            assert len(mine) == 0
            continue
        expected = con.execute(f"SELECT segment, count(*) AS n FROM ({rfm_segmentation_sql(d, lines)}) GROUP BY 1").df()
        assert dict(zip(mine.segment, mine.customers)) == dict(zip(expected.segment, expected.n))


def test_approx_scores_within_rank_error(spark):
    _check_scores(SG.approx_rfm_scores(spark, data_dir("sf0.01")))


@pytest.mark.parametrize("n", [1, 3, 7, 13, 58])
def test_approx_scores_are_exact_for_few_customers(spark, scratch, n):
    paying = SG.paying_customer_metrics(spark, data_dir("sf0.01")).orderBy("customer_id").limit(n)
    lines = spark.read.parquet(data_dir("sf0.01") + "/invoice_lines.parquet")
    lines.join(paying.select("customer_id"), "customer_id", "left_semi").select(lines.columns) \
        .write.parquet(scratch + "/invoice_lines.parquet")
    assert _check_scores(SG.approx_rfm_scores(spark, scratch)) == n


def _check_scores(scores):
    """Every score must follow from a rank within a hundredth of the customers."""
    got = scores.toPandas().set_index("customer_id").sort_index()
    m = got[["recency", "frequency", "monetary"]]
    n = len(m)
    slack = int(0.01 * n)
    ranks = {
        "recency_score": m["recency"].rank(method="min"),
        "monetary_score": m["monetary"].rank(method="min"),
        "frequency_score": m.reset_index().sort_values(["frequency", "customer_id"])
                            .assign(r=np.arange(1, n + 1)).set_index("customer_id")["r"].sort_index(),
    }
    for col, rank in ranks.items():
        for cid, r in rank.items():
            allowed = {_bin(rr, n) for rr in range(max(1, int(r) - slack), min(n, int(r) + slack) + 1)}
            b = got.loc[cid, col]
            b = 6 - b if col == "recency_score" else b
            assert b in allowed, (col, cid, r, b)
    assert (got.rfm_score == got.recency_score.astype(str) + got.frequency_score.astype(str)).all()
    return n
