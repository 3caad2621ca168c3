"""Products bought together and first-purchase cohorts."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from basketlens.plans import lines, segmentation
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_product_partners(spark, folder):
    baskets = defaultdict(set)
    for invoice, code in duck(data_dir(folder)).execute(
            f"SELECT invoice, stock_code FROM ({segmentation.RFM_LINES_SQL})").fetchall():
        baskets[invoice].add(code)
    sold = Counter(code for products in baskets.values() for code in products)
    together = Counter(pair for products in baskets.values() for pair in combinations(sorted(products), 2))
    partners = defaultdict(list)
    for (a, b), n in together.items():
        above = n * len(baskets) - sold[a] * sold[b]
        if above > 0:
            partners[a].append((-above, b, n))
            partners[b].append((-above, a, n))
    expected = {(a, rank, b, n): -above / len(baskets) for a, found in partners.items()
                for rank, (above, b, n) in enumerate(sorted(found)[:5], start=1)}
    got = {tuple(r)[:4]: r["excess"] for r in lines.product_recommendations(spark, data_dir(folder)).collect()}
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cohorts(spark, folder):
    tables = data_dir(folder)
    result = segmentation.cohort_retention(spark, tables).cache()
    # DuckDB hands days to pandas as timestamps.
    assert_same_rows(result.withColumn("cohort", F.col("cohort").cast("timestamp_ntz")),
                     duck(tables).execute(segmentation.COHORT_RETENTION_SQL).df())
    first = result.where("months_since = 0").toPandas()
    assert (first["retention"] == 1).all()
    assert first["customers"].sum() == segmentation.rfm_metrics(spark, tables).count()
