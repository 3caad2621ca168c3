"""The profile kept up to date as lines arrive, against the exact one of each month's end."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlens.operators.incremental import monthly_profile, update_profiles
from basketlens.plans import lines, profiling
from tests.conftest import data_dir

QUANTILES = {"q05": 0.05, "q50": 0.5, "q95": 0.95, "q99": 0.99}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_month(spark, folder):
    table = lines.load_invoice_lines(spark, data_dir(folder)).toPandas()
    got = profiling.incremental_line_profile(spark, data_dir(folder)).toPandas()
    arrived = table["ingested_at"].dt.to_period("M")
    assert len(got) == arrived.nunique() * len(table.columns)
    for row in got.itertuples():
        known = table.loc[arrived <= row.month.strftime("%Y-%m"), row.column_name]
        values = known.dropna()
        assert (row.rows, row.nulls) == (len(known), len(known) - len(values))
        distinct = values.nunique()
        assert abs(row.distinct_values - distinct) <= (1 if distinct < 20 else 0.05 * distinct)
        if row.column_name not in ("quantity", "price", "customer_id") or values.empty:
            assert np.isnan([row.q0, row.q05, row.q50, row.q95, row.q99, row.q100]).all()
            continue
        ordered = np.sort(values.to_numpy(float))
        assert (row.q0, row.q100) == (ordered[0], ordered[-1])
        for name, p in QUANTILES.items():
            first, last = (np.searchsorted(ordered, getattr(row, name), side) for side in ("left", "right"))
            assert first < last, "the value does not occur"
            assert first + 1 - 0.01 * len(ordered) - 1 <= p * len(ordered) <= last + 0.01 * len(ordered) + 1


def test_new_lines_only(spark, scratch):
    """Made-up deliveries: a day goes on after the first run, a run is repeated, and old lines are gone by then."""
    def delivery(*hours):
        rows = [(float(h), dt.datetime(2024, 1, 30) + dt.timedelta(hours=h)) for h in hours]
        return spark.createDataFrame(rows, "x double, ingested_at timestamp_ntz")

    table = f"{scratch}/profiles"
    update_profiles(delivery(1, 2, 30), table)
    for _ in range(2):
        days = update_profiles(delivery(30, 31, 50), table)
    got = monthly_profile(days).where("column_name = 'x'").orderBy("month").collect()
    assert [(r["month"].month, r["rows"], r["distinct_values"], r["q0"], r["q100"]) for r in got] == [
        (1, 4, 4, 1.0, 31.0), (2, 5, 5, 1.0, 50.0)]
    assert days.agg(F.count_distinct("day")).first()[0] == 3
