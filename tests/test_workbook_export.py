"""Workbook exports: round trips, full sheets, replaced and failed exports."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from basketlens.plans import segmentation
from basketlens.sources.workbook_export import export_workbooks, read_exported_workbooks
from tests.conftest import data_dir


def workbooks(path: str) -> list[str]:
    return glob.glob(f"{path}/versions/*/*")


def test_segments_round_trip(spark, scratch):
    got = segmentation.export_segment_workbooks(spark, data_dir("sf0.01"), export_path=scratch)
    expected = segmentation.rfm_segmentation(spark, data_dir("sf0.01")).select(*got.columns)
    # Spend is summed anew, so its last digits may differ.
    rounded = [F.round(c, 6) if c == "monetary" else F.col(c) for c in got.columns]
    assert sorted(got.select(*rounded).collect()) == sorted(expected.select(*rounded).collect())
    names = {os.path.basename(p).split("-")[0] for p in workbooks(scratch)}
    assert names == {r["segment"] for r in expected.select("segment").distinct().collect()}


def test_values_full_sheets_and_replacement(spark, scratch):
    """Made-up values that a spreadsheet could spoil: long numbers, signs of XML, blanks and nulls."""
    rows = [("a/b:c", i, x, t) for i, (x, t) in enumerate([
        (0.1 + 0.2, "007"), (None, " <&> "), (1e-300, ""), (-2.5, None), (float("nan"), "\u00e9\U0001f600"), (3.0, "1e5")])]
    rows += [("big", 2**53 + i, 1.0, "x") for i in range(10)]
    df = spark.createDataFrame(rows, "part string, n long, x double, t string")
    folder = export_workbooks(df, scratch, "part", "n", sheet_rows=4)
    assert len(os.listdir(folder)) >= 2 + 4
    assert sorted(map(repr, read_exported_workbooks(spark, scratch, df.schema).collect())) == sorted(map(repr, df.collect()))
    export_workbooks(df.where("part = 'big' and n % 2 = 0"), scratch, "part", "n")
    assert read_exported_workbooks(spark, scratch, df.schema).count() == 5


def test_failed_export_leaves_nothing(spark, scratch):
    df = spark.range(100).select(F.lit("a").alias("part"), F.col("id").alias("n"))
    export_workbooks(df, scratch, "part", "n")
    before = workbooks(scratch)
    broken = df.repartition(4).select("part", F.when(F.col("n") == 70, F.raise_error(F.lit("lost"))).otherwise(F.col("n")).alias("n"))
    with pytest.raises(Exception, match="lost"):
        export_workbooks(broken, scratch, "part", "n")
    assert workbooks(scratch) == before
    assert read_exported_workbooks(spark, scratch, df.schema).count() == 100
