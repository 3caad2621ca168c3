"""Value scoring, tiers, top lists, merges and audiences against NumPy and DuckDB."""

import math
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from basketlens.plans import lifetime as LJ
from basketlens.plans import segmentation as SG
from basketlens.plans import value as V
from tests import model_reference as ref
from tests.conftest import data_dir
from tests.frames import duck

BG = (0.243, 4.414, 0.793, 2.426)
GG = (6.25, 3.74, 15.44)
FOLDER = "sf0.01"


def _tiers(clv: pd.Series) -> pd.Series:
    present = clv.notna()
    n = int(present.sum())
    rank = clv[present].rank(method="min")
    bins = rank.map(lambda r: 1 if n == 1 else max(1, math.ceil(4 * (r - 1) / (n - 1))))
    out = pd.Series([None] * len(clv), index=clv.index, dtype=object)
    out[present] = bins.map(lambda b: "DCBA"[int(b) - 1])
    return out


@pytest.fixture(scope="module")
def summary():
    return duck(data_dir(FOLDER)).execute(LJ.LIFETIME_SUMMARY_SQL).df().sort_values("customer_id").reset_index(drop=True)


@pytest.fixture(scope="module")
def expected_values(summary):
    s = summary.copy()
    s["expected_average_profit"] = [ref.expected_spend(x, m, *GG) for x, m in zip(s.frequency, s.monetary)]
    s["clv"] = [ref.clv(x, tx, T, m, BG, GG, 12) for x, tx, T, m in
                zip(s.frequency, s.recency, s.tenure, s.monetary)]
    s["segment"] = _tiers(s["clv"].astype(float))
    return s


def test_score_customer_values(spark, expected_values):
    got = V.score_customer_values(spark, data_dir(FOLDER)).toPandas().sort_values("customer_id").reset_index(drop=True)
    assert list(got.columns) == ["customer_id", "recency", "tenure", "frequency", "monetary",
                                 "expected_average_profit", "clv", "segment"]
    assert (got.customer_id.values == expected_values.customer_id.values).all()
    assert np.allclose(got.clv.values, expected_values.clv.values.astype(float), rtol=1e-8)
    assert (got.segment.values == expected_values.segment.values).all()


def test_value_tier_summary(spark, expected_values):
    got = {r["segment"]: r for r in V.value_tier_summary(spark, data_dir(FOLDER)).collect()}
    for seg, grp in expected_values.groupby("segment"):
        assert got[seg]["customers"] == len(grp)
        assert got[seg]["clv_sum"] == pytest.approx(grp.clv.sum(), rel=1e-8)
        assert got[seg]["frequency_sum"] == grp.frequency.sum()


def test_top_lists(spark, expected_values):
    top = V.top_expected_spend(spark, data_dir(FOLDER), n=20).toPandas()
    exp = expected_values.sort_values(["expected_average_profit", "customer_id"], ascending=[False, True]).head(20)
    assert list(top.customer_id) == list(exp.customer_id) and list(top["rank"]) == list(range(1, 21))
    top = V.top_lifetime_value(spark, data_dir(FOLDER), n=10).toPandas()
    assert sorted(set(top.months)) == [1, 6, 12] and len(top) == 30
    twelve = top[top.months == 12].sort_values("rank")
    exp = expected_values.sort_values(["clv", "customer_id"], ascending=[False, True]).head(10)
    assert list(twelve.customer_id) == list(exp.customer_id)
    purchases = V.top_expected_purchases(spark, data_dir(FOLDER), n=10).toPandas()
    assert len(purchases) == 20 and set(purchases.weeks) == {4, 48}


def test_value_tiers_on_histories(spark):
    got = LJ.value_tiers(spark, data_dir(FOLDER)).toPandas()
    counts = got.segment.value_counts()
    assert set(counts.index) == {"A", "B", "C", "D"}
    assert counts.max() - counts.min() <= 1 + got.clv.duplicated().sum()


def test_merge_is_idempotent(spark, scratch):
    import os
    table = os.path.join(scratch, "values")
    first = V.merge_customer_values(spark, data_dir(FOLDER), value_table=table).toPandas()
    second = V.merge_customer_values(spark, data_dir(FOLDER), value_table=table).toPandas()
    key = ["customer_id"]
    a = first.sort_values(key).reset_index(drop=True)
    b = second.sort_values(key).reset_index(drop=True)
    assert a.customer_id.tolist() == b.customer_id.tolist()
    assert a.stale.tolist() == b.stale.tolist()
    assert a.customer_id.is_unique
    plain = V.merge_customer_values(spark, data_dir(FOLDER)).toPandas().sort_values(key).reset_index(drop=True)
    assert plain.customer_id.tolist() == a.customer_id.tolist()
    assert (plain.stale == a.stale).all()
    new_ids = set(V.score_customer_values(spark, data_dir(FOLDER)).toPandas().customer_id)
    assert set(plain.customer_id[~plain.stale]) == new_ids
    assert (plain.as_of[~plain.stale] == pd.Timestamp("2024-12-11")).all()
    assert (plain.as_of[plain.stale] == pd.Timestamp("2024-06-11")).all()


def test_merge_keeps_dropped_customers_stale(spark):
    stored = spark.createDataFrame(
        [(1, 10.0, "A", datetime(2024, 6, 11), False), (2, 5.0, "B", datetime(2024, 6, 11), False),
         (3, 1.0, "D", datetime(2024, 1, 1), True)],
        "customer_id bigint, clv double, segment string, as_of timestamp_ntz, stale boolean")
    new = spark.createDataFrame([(1, 12.0, "A"), (4, None, None)], "customer_id bigint, clv double, segment string")
    once = V.merge_snapshot(stored, new, "2024-12-11 00:00:00")
    twice = V.merge_snapshot(once, new, "2024-12-11 00:00:00")
    for frame in (once, twice):
        got = {r.customer_id: r for r in frame.collect()}
        assert sorted(got) == [1, 2, 3, 4]
        assert (got[1].clv, got[1].stale, str(got[1].as_of)) == (12.0, False, "2024-12-11 00:00:00")
        assert (got[2].clv, got[2].segment, got[2].stale, str(got[2].as_of)) == (5.0, "B", True, "2024-06-11 00:00:00")
        assert got[3].stale and got[3].clv == 1.0
        assert got[4].clv is None and not got[4].stale


def test_crosstab_and_audience(spark):
    tables = data_dir(FOLDER)
    cross = V.segment_tier_crosstab(spark, tables).toPandas()
    segments = SG.rfm_segmentation(spark, tables).toPandas()
    values = V.score_customer_values(spark, tables).toPandas()
    both = segments.merge(values[["customer_id", "segment", "clv"]].rename(columns={"segment": "tier"}),
                          on="customer_id")
    assert cross.customers.sum() == len(both)
    audience = V.campaign_audience_by_tier(spark, tables, "champions", "A").toPandas()
    exp = both[(both.segment == "champions") & (both.tier == "A")]
    assert sorted(audience.customer_id) == sorted(exp.customer_id)


def test_write_value_table_replaces(spark, scratch):
    import os
    table = os.path.join(scratch, "value_table")
    first = V.write_customer_value_table(spark, data_dir("sf0.001"), table).count()
    second = V.write_customer_value_table(spark, data_dir("sf0.001"), table)
    assert second.count() == first
    assert second.schema["customer_id"].dataType.simpleString() == "bigint"


def test_saved_models_give_the_same_values_without_a_fit(spark, scratch, monkeypatch):
    models = scratch + "/models"
    fitted = V.customer_lifetime_value(spark, data_dir(FOLDER), model_path=models).toPandas().set_index("customer_id")

    def no_fit(*args):
        raise AssertionError("scoring must not refit")

    monkeypatch.setattr(V, "fit_purchase", no_fit)
    monkeypatch.setattr(V, "fit_spend", no_fit)
    got = V.score_with_saved_models(spark, data_dir(FOLDER), models).toPandas().set_index("customer_id")
    assert len(got) == len(fitted) and (got.expected_48w >= got.expected_4w).all()
    joined = got.join(fitted[["clv", "segment"]], rsuffix="_fitted")
    assert np.allclose(joined.clv_12m.astype(float), joined.clv.astype(float), rtol=1e-9, equal_nan=True)
    assert (joined.segment.dropna() == joined.segment_fitted.dropna()).all()
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        V.score_with_saved_models(spark, data_dir(FOLDER), scratch + "/nothing")
