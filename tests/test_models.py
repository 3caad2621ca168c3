"""Model formulas, scoring and fits against fixed values, NumPy versions and a Nelder-Mead search."""

import os
import warnings

import pytest

from basketlens.functions import models as M
from basketlens.plans import lifetime as LJ
from tests import model_reference as ref
from tests.conftest import data_dir

BG = (0.243, 4.414, 0.793, 2.426)
GG = (6.25, 3.74, 15.44)
CASES = [  # x, tx, T, m and the values at the parameters above
    (2, 30.43, 38.86, 22.35, -9.458606, -3.551317, 0.147334, 1.459339, 24.663714, 3.900875, 20.600636, 36.289211),
    (7, 29.43, 38.86, 73.74, -21.863276, -6.054867, 0.417503, 3.942997, 71.469671, 32.014664, 164.541866,
     283.532776),
    (2, 0.0, 1.0, 10.0, -4.803954, -4.211826, 1.041281, 6.247329, 14.534121, 16.096931, 61.087856, 90.406273),
    (60, 52.0, 53.0, 500.0, -62.001495, -14.023407, 3.942420, 37.847649, 496.628633, 2101.134554, 10906.098111,
     18922.616464),
]


@pytest.fixture(scope="module")
def scored(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "frequency long, recency double, tenure double, monetary double")
    clv = M.lifetime_values("frequency", "recency", "tenure", "monetary", BG, GG)
    out = df.select(
        M.purchase_log_likelihood("frequency", "recency", "tenure", *BG).alias("ll"),
        M.spend_log_likelihood("frequency", "monetary", *GG).alias("gll"),
        M.expected_purchases("frequency", "recency", "tenure", 4.0, *BG).alias("e4"),
        M.expected_purchases("frequency", "recency", "tenure", 48.0, *BG).alias("e48"),
        M.expected_spend("frequency", "monetary", *GG).alias("es"),
        clv[1].alias("c1"), clv[6].alias("c6"), clv[12].alias("c12"))
    return out.collect()


@pytest.mark.parametrize("i", range(len(CASES)))
def test_fixed_parameter_values(scored, i):
    expected = CASES[i][4:]
    got = scored[i]
    for value, want in zip(got, expected):
        assert value == pytest.approx(want, abs=1e-6)


def test_worked_example_and_overflow(spark):
    df = spark.createDataFrame([(2, 30.43, 38.86, 39.0), (2000, 52.0, 53.0, 52.0)],
                               "x long, tx double, age double, horizon double")
    got = df.select(M.expected_purchases("x", "tx", "age", "horizon", *BG).alias("e")).collect()
    assert got[0]["e"] == pytest.approx(1.226028, abs=1e-6)
    assert got[1]["e"] == pytest.approx(1.898e-9, rel=1e-3)


def test_expected_purchases_match_paper_series(spark):
    rows = [(1, 0.0, 5.0), (3, 10.0, 20.0), (12, 40.0, 41.0), (5, 2.0, 60.0)]
    params = [(0.5, 10.0, 0.4, 3.0), (2.0, 40.0, 1.5, 4.0), (0.3, 2.0, 3.5, 1.2)]
    df = spark.createDataFrame(rows, "x long, tx double, T double")
    for p in params:
        for t in (4.0, 26.0, 52.0):
            got = [r[0] for r in df.select(M.expected_purchases("x", "tx", "T", t, *p)).collect()]
            for (x, tx, T), g in zip(rows, got):
                assert g == pytest.approx(ref.expected_purchases(x, tx, T, t, *p), rel=1e-9, abs=1e-12)


def test_a_equal_one_is_the_limit(spark):
    df = spark.createDataFrame([(3, 10.0, 20.0)], "x long, tx double, T double")
    at_one = df.select(M.expected_purchases("x", "tx", "T", 12.0, 0.5, 5.0, 1.0, 2.0)).first()[0]
    near = ref.expected_purchases(3, 10.0, 20.0, 12.0, 0.5, 5.0, 1.0 + 1e-7, 2.0)
    assert at_one == pytest.approx(near, rel=1e-5)


def test_forecasts_grow_and_discount(spark):
    df = spark.createDataFrame([c[:4] for c in CASES], "frequency long, recency double, tenure double, monetary double")
    e = df.select(*[M.expected_purchases("frequency", "recency", "tenure", float(t), *BG).alias(f"e{t}")
                    for t in (0, 4, 12, 48)]).collect()
    for row in e:
        assert row["e0"] == 0.0
        assert row["e0"] < row["e4"] < row["e12"] < row["e48"]
    low = df.select(M.lifetime_values("frequency", "recency", "tenure", "monetary", BG, GG, (12,), 0.01)[12]).collect()
    high = df.select(M.lifetime_values("frequency", "recency", "tenure", "monetary", BG, GG, (12,), 0.05)[12]).collect()
    assert all(h[0] < lo[0] for h, lo in zip(high, low))


@pytest.fixture(scope="module")
def histories(spark):
    usable = LJ.usable_histories(spark, data_dir("sf0.01"))
    return usable.toPandas(), usable
