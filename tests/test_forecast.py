"""Planning months, forecast checks and churn risk."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.models import churn_probability
from basketlens.plans import forecast, lifetime, value, workbooks
from basketlens.plans.sql_common import rfm_segmentation_sql
from tests.conftest import data_dir
from tests.frames import duck


@pytest.fixture(scope="module")
def values(spark):
    return value.customer_lifetime_value(spark, data_dir("sf0.01")).toPandas().set_index("customer_id")


def test_months_add_up_to_lifetime_value(spark, values):
    months = forecast.revenue_forecast_by_month(spark, data_dir("sf0.01")).orderBy("month").toPandas()
    assert months["month"].tolist() == list(range(1, 13))
    assert months["discounted_revenue"].sum() == pytest.approx(values["clv"].sum(), rel=1e-6)
    assert (months["expected_purchases"].diff().dropna() < 0).all()


def test_churn_risk(spark, values):
    risk = forecast.customer_churn_risk(spark, data_dir("sf0.01")).toPandas().set_index("customer_id")
    assert set(risk.index) == set(values.index)
    assert risk["churn_probability"].between(0, 1).all()
    back = (risk["value_if_active"] - risk["value_at_risk"]).loc[values.index]
    assert back.to_numpy() == pytest.approx(values["clv"].to_numpy(), rel=1e-6, abs=1e-6)


def test_churn_of_very_frequent_buyers_is_a_number(spark):
    rows = spark.createDataFrame([(5000, 1.0, 100.0), (5000, 100.0, 100.0), (0, 0.0, 9.0)], "x long, tx double, T double")
    gone, here, new = [r[0] for r in rows.select(churn_probability("x", "tx", "T", 0.2, 4.4, 0.8, 2.4)).collect()]
    assert gone == 1.0 and 0 < here < 0.001 and new == 0.0


def test_holdout_counts_later_sales(spark, tmp_path):
    """Made-up later sales for three known customers: two invoices, a cancellation only, and nothing."""
    lines = spark.read.parquet(f"{data_dir('sf0.01')}/invoice_lines.parquet").where("invoice_date < '2024-06-11'")
    known = [r[0] for r in lifetime.L.lifetime_summary(lines, "2024-06-11 00:00:00").orderBy("customer_id")
             .select("customer_id").take(3)]
    day = dt.datetime(2024, 7, 1)

    def sale(invoice, quantity, price, customer, when=day):
        return invoice, "22", "cup", quantity, when, price, customer, "United Kingdom", when

    later = [sale("900", 3, 2.0, known[0]), sale("900", 100000, 1.5, known[0]), sale("901", 1, 4.0, known[0]),
             sale("C902", -1, 4.0, known[1]), sale("903", 1, 4.0, 987654321),
             sale("904", 1, 4.0, known[0], dt.datetime(2024, 12, 11))]
    lines.unionByName(spark.createDataFrame(later, S.INVOICE_LINES)).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    check = forecast.holdout_forecast_check(spark, str(tmp_path)).toPandas()
    summary = lifetime.L.lifetime_summary(lines, "2024-06-11 00:00:00").toPandas().set_index("customer_id")
    sizes = summary.groupby("frequency").size()
    assert dict(zip(check["frequency"], check["customers"])) == sizes.to_dict()
    sold = check[check["actual_purchases"] > 0]
    assert sold[["frequency", "actual_purchases", "actual_spend"]].values.tolist() == [
        [summary.loc[known[0], "frequency"], 2, 150010.0]]
    assert check["actual_spend"].sum() == 150010.0
    assert (check["expected_purchases"] > 0).all() and check["expected_spend"].map(math.isfinite).all()


def test_combined_customers(spark, tmp_path):
    tables = data_dir("sf0.01")
    got = value.combined_customer_table(spark, tables, quarantine_path=f"{tmp_path}/rejected").toPandas()
    con = duck(tables)
    sheets = workbooks.ingest_workbook_rows(spark, tables).select(*S.LINE_FIELDS).toPandas()
    con.register("sheets", sheets)
    fields = ", ".join(S.LINE_FIELDS)
    con.execute(f"""CREATE TABLE both_sources AS SELECT DISTINCT {fields} FROM invoice_lines
                    UNION ALL SELECT {fields} FROM sheets""")
    complete = " AND ".join(f"{c} IS NOT NULL" for c in S.LINE_FIELDS)
    expected = con.execute(rfm_segmentation_sql("2025-01-01 00:00:00", f"""
        SELECT * FROM both_sources WHERE {complete} AND NOT isnan(price) AND NOT contains(invoice, 'C')""")).df()
    columns = ["customer_id", "recency", "frequency", "rfm_score", "segment"]
    assert (got[columns].sort_values("customer_id").values.tolist()
            == expected[columns].sort_values("customer_id").values.tolist())
    assert got["clv"].notna().sum() > 100 and (got["clv"].isna() == got["value_tier"].isna()).all()
    rejected = spark.read.parquet(f"{tmp_path}/rejected")
    assert rejected.count() == workbooks.workbook_row_rejects(spark, tables).count()
    assert rejected.where(F.col("reason").isNull()).count() == 0
