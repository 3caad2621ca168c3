"""Exact distributed ranks, quantile bins and quantiles against pandas and NumPy."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from basketlens.operators import selection
from basketlens.operators.positions import exact_positions
from basketlens.operators.ranking import DuplicateEdges, exact_quantiles, quantile_bins


def _frame(spark, values, groups=None):
    rows = [(i + 1, None if v is None else float(v), (groups[i] if groups else "g")) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "id long, value double, grp string")


values_st = st.lists(st.one_of(st.integers(-5, 5), st.none()), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=values_st, ranges=st.integers(1, 7))
def test_positions_match_pandas(spark, values, ranges):
    df = _frame(spark, values)
    got = exact_positions(df, "value", [], ["id"], num_ranges=ranges).toPandas().set_index("id").sort_index()
    pdf = pd.DataFrame({"id": range(1, len(values) + 1), "value": values}).set_index("id")
    present = pdf["value"].notna()
    ordered = pdf[present].sort_values(["value"], kind="stable")
    expected_pos = pd.Series(range(1, present.sum() + 1), index=ordered.index, dtype="float")
    expected_rank = pdf.loc[present, "value"].rank(method="min")
    assert (got.loc[present, "_pos"].astype(float) == expected_pos.sort_index()).all()
    assert (got.loc[present, "_rank"].astype(float) == expected_rank).all()
    assert got.loc[~present, "_pos"].isna().all()
    assert (got["_n"] == present.sum()).all()


def test_hot_value_spread_over_ranges(spark):
    # A third of the rows share one value; ranks and positions stay exact.
    values = [7] * 40 + list(range(80))
    df = _frame(spark, values)
    got = exact_positions(df, "value", [], ["id"], num_ranges=9).toPandas().set_index("id").sort_index()
    expected_rank = pd.Series(values, index=range(1, 121)).rank(method="min")
    assert (got["_rank"].astype(float) == expected_rank).all()
    assert sorted(got["_pos"]) == list(range(1, 121))


def test_grouped_positions(spark):
    values = [3, 1, 2, 2, 5, 1, 1, 4, None]
    groups = ["a", "a", "a", "b", "b", "b", "b", "b", "b"]
    got = exact_positions(_frame(spark, values, groups), "value", ["grp"], ["id"], num_ranges=3).toPandas()
    got = got.set_index("id").sort_index()
    assert list(got["_rank"][:3]) == [3, 1, 2]
    assert list(got["_rank"][3:8]) == [3, 5, 1, 1, 4]
    assert list(got["_n"]) == [3, 3, 3, 5, 5, 5, 5, 5, 5]


def _qcut_bins(values, k):
    return list(pd.qcut(pd.Series(values), k, labels=False) + 1)


def _exact_bins(values, k):
    """Bins by the rank rule with exact fractions; None when two interpolated edges coincide."""
    ordered = sorted(values)
    n = len(ordered)

    def edge(i):
        exact = Fraction(i * (n - 1), k)
        lo, hi = math.floor(exact), math.ceil(exact)
        return ordered[lo] + (ordered[hi] - ordered[lo]) * (exact - lo)

    edges = [edge(i) for i in range(k + 1)]
    if n > 1 and len(set(edges)) < len(edges):
        return None
    less = [sum(1 for w in values if w < v) for v in values]
    return [1 if n == 1 else max(1, math.ceil(Fraction(k * r, n - 1))) for r in less]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(0, 30), min_size=6, max_size=50))
def test_bins_match_exact_rank_rule(spark, values):
    # pandas qcut is not the oracle here: its float grid (0.6000000000000001)
    # can separate edges that are equal, which must fail the job.
    df = _frame(spark, values)
    expected = _exact_bins(values, 5)
    if expected is None:
        with pytest.raises(DuplicateEdges):
            quantile_bins(df, "value", 5, "bin", ["id"])
        return
    got = quantile_bins(df, "value", 5, "bin", ["id"]).toPandas().set_index("id").sort_index()
    assert list(got["bin"]) == expected


def test_bins_agree_with_qcut_on_distinct_values(spark):
    values = [5, 3, 17, 8, 1, 12, 30, 21, 4, 9, 2, 26]
    got = quantile_bins(_frame(spark, values), "value", 5, "bin", ["id"]).toPandas()
    assert list(got.sort_values("id")["bin"]) == _qcut_bins(values, 5)


def test_float_noise_does_not_hide_equal_edges(spark):
    with pytest.raises(DuplicateEdges):
        quantile_bins(_frame(spark, [0, 0, 13, 14, 14, 14, 14, 27, 16, 16, 30]), "value", 5, "bin", ["id"])


def test_bins_by_row_match_qcut_of_first_rank(spark):
    values = [1, 1, 1, 1, 2, 2, 3, 5, 5, 5, 5, 5]
    df = _frame(spark, values)
    got = quantile_bins(df, "value", 5, "bin", ["id"], by_row=True, on_duplicate_edges="ignore")
    got = got.toPandas().set_index("id").sort_index()
    expected = _qcut_bins(pd.Series(values).rank(method="first"), 5)
    assert list(got["bin"]) == expected


def test_fixture_bins(spark):
    got = quantile_bins(_frame(spark, [1, 2, 3, 4, 5, 6, 7]), "value", 5, "bin", ["id"]).toPandas()
    assert list(got.sort_values("id")["bin"]) == [1, 1, 2, 3, 4, 5, 5]
    ties = [1, 2, 2, 2, 3, 4, 5, 6, 7, 8]
    got = quantile_bins(_frame(spark, ties), "value", 5, "bin", ["id"]).toPandas()
    assert list(got.sort_values("id")["bin"]) == [1, 1, 1, 1, 3, 3, 4, 4, 5, 5]
    with pytest.raises(DuplicateEdges):
        quantile_bins(_frame(spark, [4] * 10), "value", 5, "bin", ["id"])


def test_null_values_get_null_bins(spark):
    got = quantile_bins(_frame(spark, [1, None, 2, 3, 4, 5]), "value", 5, "bin", ["id"]).toPandas()
    got = got.set_index("id").sort_index()
    assert pd.isna(got.loc[2, "bin"])
    assert list(got["bin"].dropna().astype(int)) == [1, 2, 3, 4, 5]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.floats(-100, 100, allow_nan=False), st.none()), min_size=1, max_size=40))
def test_quantiles_match_numpy(spark, values):
    df = _frame(spark, values)
    probs = (0.0, 0.01, 0.25, 0.5, 0.95, 1.0)
    got = exact_quantiles(df, ["value"], probs, [f"p{i}" for i in range(len(probs))]).first()
    present = np.array([v for v in values if v is not None])
    for i, p in enumerate(probs):
        if len(present) == 0:
            assert got[f"p{i}"] is None
        else:
            assert got[f"p{i}"] == pytest.approx(float(np.quantile(present, p)), rel=1e-9, abs=1e-9)


def test_fence_example(spark):
    from basketlens.operators.lifetime import cap_outliers, outlier_fences
    values = [-10000] + list(range(1, 100)) + [10000, None]
    df = spark.createDataFrame([(None if v is None else float(v),) for v in values], "quantity double")
    fences = outlier_fences(df, ["quantity"]).first()
    assert fences["low_fence"] == pytest.approx(-146)
    assert fences["up_fence"] == pytest.approx(246)
    capped = [r[0] for r in cap_outliers(df, outlier_fences(df, ["quantity"]), ["quantity"]).collect()]
    assert -146 in capped and 246 in capped and None in capped
    assert -10000 not in capped and 10000 not in capped


def test_many_bins_per_group_match_rank_rules(spark):
    from basketlens.operators.ranking import BinSpec, quantile_bins_many
    rng = np.random.default_rng(7)
    rows = []
    for g, size in (("a", 40), ("b", 23), ("c", 1)):
        for i in range(size):
            rows.append((len(rows) + 1, g, float(rng.integers(0, 9)), float(rng.normal()), int(rng.integers(1, 4))))
    # Odd rows: a null and a NaN value, and a group whose values are all null.
    rows.append((len(rows) + 1, "a", None, float("nan"), 2))
    rows.append((len(rows) + 1, "d", None, None, None))
    df = spark.createDataFrame(rows, "id long, grp string, x double, y double, f long")
    specs = [BinSpec("x", "bx", on_duplicate_edges="ignore", descending_labels=True),
             BinSpec("y", "by"),
             BinSpec("f", "bf", by_row=True, on_duplicate_edges="ignore")]
    got = quantile_bins_many(df, specs, 5, ["id"], ["grp"]).toPandas().set_index("id").sort_index()
    pdf = pd.DataFrame(rows, columns=["id", "grp", "x", "y", "f"]).set_index("id")
    for g, part in pdf.groupby("grp"):
        for col, out, method, desc in (("x", "bx", "min", True), ("y", "by", "min", False), ("f", "bf", "first", False)):
            present = part[col].notna()
            n = int(present.sum())
            ordered = part[present].sort_values([col], kind="stable") if method == "first" else part[present]
            rank = ordered[col].rank(method=method)
            expected = rank.map(lambda r: 1 if n == 1 else max(1, math.ceil(Fraction(5 * (int(r) - 1), n - 1))))
            if desc:
                expected = 6 - expected
            assert list(got.loc[expected.index, out].astype(int)) == list(expected.astype(int)), (g, col)
            assert got.loc[part.index[~present], out].isna().all()
    assert len(got) == len(rows)


def test_positions_beyond_32_bits(spark):
    # Each row stands for two billion equal ones, so positions pass 2^31.
    df = spark.createDataFrame([("a", float(v), 2_000_000_000) for v in (3, 1, 2, 2)], "grp string, v double, w long")
    wanted = {("a",): [0, 2_000_000_000, 5_999_999_999, 7_999_999_999, 8_000_000_000]}
    counts, found = selection.select_positions(df, "v", ["grp"], wanted, weight_col="w")
    assert counts == {("a",): 8_000_000_000}
    assert found[("a",)] == {0: (1.0, 0), 2_000_000_000: (2.0, 2_000_000_000), 5_999_999_999: (2.0, 2_000_000_000),
                             7_999_999_999: (3.0, 6_000_000_000)}


def test_selected_positions_per_group(spark):
    rng = np.random.default_rng(3)
    values = [7.0] * 100 + list(rng.normal(size=150)) + [None, float("nan")]
    groups = ["a"] * 120 + ["b"] * 132
    df = _frame(spark, values, groups)
    counts, found = selection.select_positions(df, "value", ["grp"], lambda n: [0, n // 3, n // 2, n - 1])
    for g in ("a", "b"):
        present = np.sort(np.array([v for v, gg in zip(values, groups)
                                    if gg == g and v is not None and not np.isnan(v)]))
        assert counts[(g,)] == len(present)
        for t in (0, len(present) // 3, len(present) // 2, len(present) - 1):
            v, less = found[(g,)][t]
            assert v == present[t]
            assert less == int(np.sum(present < present[t]))
    everything = np.array([v for v in values if v is not None and not np.isnan(v)])
    probs = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = exact_quantiles(df, ["value", "id"], probs, [f"p{i}" for i in range(len(probs))]).collect()
    by_column = {r["column_name"]: r for r in got}
    for i, p in enumerate(probs):
        assert by_column["value"][f"p{i}"] == pytest.approx(float(np.quantile(everything, p)), rel=1e-12)
        assert by_column["id"][f"p{i}"] == pytest.approx(float(np.quantile(np.arange(1, 253), p)), rel=1e-12)


@pytest.mark.parametrize("grid,fetched", [(1000, 20_000), (7, 3), (50, 0)])
def test_positions_with_small_brackets(spark, monkeypatch, grid, fetched):
    """Coarse sketches and brackets that may show few values make the search look again, also among ties."""
    monkeypatch.setattr(selection, "GRID", grid)
    monkeypatch.setattr(selection, "FETCHED_ROWS", fetched)
    monkeypatch.setattr(selection, "MARGIN", 0)
    monkeypatch.setattr(selection, "SKETCH_SIZE", 16)
    rng = np.random.default_rng(5)
    values = np.concatenate([np.full(700, 2.0), np.full(400, 3.0), rng.normal(2.5, 1, 900), rng.integers(0, 9, 500)])
    groups = [None if i % 3 else "a" for i in range(len(values))]
    df = spark.createDataFrame(list(zip(groups, map(float, values))), "grp string, v double").repartition(5)
    counts, found = selection.select_positions(df, "v", ["grp"], lambda n: range(0, n, n // 11))
    for group in ("a", None):
        ordered = np.sort([v for v, g in zip(values, groups) if g == group])
        assert counts[(group,)] == len(ordered)
        assert found[(group,)] == {p: (ordered[p], int((ordered < ordered[p]).sum()))
                                   for p in range(0, len(ordered), len(ordered) // 11)}


def test_bins_of_a_null_group(spark):
    df = spark.createDataFrame([(g, i, float(i)) for g in (None, "a") for i in range(10)], "grp string, id long, v double")
    got = quantile_bins(df, "v", 5, "bin", ["id"], ["grp"], by_row=True).collect()
    assert sorted((str(r["grp"]), r["id"], r["bin"]) for r in got) == sorted(
        (str(g), i, max(1, math.ceil(Fraction(5 * i, 9)))) for g in (None, "a") for i in range(10))
