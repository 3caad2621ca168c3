"""Cohorts: customers grouped by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers, share of the cohort and revenue per cohort month and months since.

    Expects cleaned lines.  They are first reduced to one row per customer and
    month; everything after that works on this grid, whose rows per customer are
    bounded by the months covered.
    """
    month = F.trunc("invoice_date", "month")
    grid = lines.groupBy("customer_id", month.alias("month")).agg(
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("revenue"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = F.months_between("month", "cohort").cast("int")
    cells = (grid.withColumn("cohort", cohort).groupBy("cohort", since.alias("months_since"))
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue").alias("revenue")))
    # Every customer of a cohort buys in its first month, so that cell holds the cohort's size.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return cells.select("cohort", "months_since", "customers", (F.col("customers") / size).alias("retention"), "revenue")
