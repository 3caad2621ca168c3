"""Forecast jobs: planning months, checking forecasts on later sales, and customers at risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.functions.dates import ts_literal
from basketlens.functions.models import churn_probability, expected_purchases, lifetime_values, monthly_purchases
from basketlens.operators import lifetime as L
from basketlens.operators import scoring as SC
from basketlens.operators.cleaning import DEFAULT_COUNTRY, line_total
from basketlens.plans.value import DEFAULT_AS_OF, fitted_customers
from basketlens.sources.files import load

HISTORY = ("frequency", "recency", "tenure")


def revenue_forecast_by_month(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                              country: str = DEFAULT_COUNTRY, months: int = 12,
                              discount_rate: float = SC.DISCOUNT_RATE) -> DataFrame:
    """Purchases and revenue to expect from today's customers in each of the next months.

    All months are summed in one pass over the customers.  Customers without an
    expected spend count in the purchases only.  The discounted months add up to
    the customers' lifetime values over the same horizon.
    """
    summary, purchase, spend = fitted_customers(load(spark, tables_dir, "invoice_lines"), as_of, country)
    scored = SC.with_expected_spend(summary, spend.params).select(
        F.col("expected_average_profit").alias("spend"),
        F.array(*monthly_purchases(*HISTORY, purchase.params, months)).alias("purchases"))
    sums = scored.agg(*[F.sum(F.col("purchases")[i]).alias(f"p{i}") for i in range(months)],
                      *[F.sum(F.col("purchases")[i] * F.col("spend")).alias(f"r{i}") for i in range(months)])
    rows = F.array(*[F.struct(F.lit(i + 1).alias("month"), F.coalesce(f"p{i}", F.lit(0.0)).alias("expected_purchases"),
                              F.coalesce(f"r{i}", F.lit(0.0)).alias("expected_revenue")) for i in range(months)])
    return sums.select(F.inline(rows)).withColumn(
        "discounted_revenue", F.col("expected_revenue") / F.pow(F.lit(1.0 + discount_rate), "month"))


def holdout_forecast_check(spark: SparkSession, tables_dir: str, cutoff: str = "2024-06-11 00:00:00",
                           end: str = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Forecasts made at ``cutoff`` against what the customers bought until ``end``, by past frequency.

    Both models are fitted on the lines before the cut-off only.  Customers who
    bought nothing afterwards count with zero; new customers have no forecast and
    do not count.  Later sales are taken as they are, without the fences that cap
    the models' input.
    """
    lines = load(spark, tables_dir, "invoice_lines")
    at = F.col("invoice_date")
    summary, purchase, spend = fitted_customers(lines.where(at < ts_literal(cutoff)), cutoff, country)
    weeks = (dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(cutoff)) / dt.timedelta(weeks=1)
    expected = SC.with_expected_spend(summary, spend.params).select(
        "customer_id", "frequency", expected_purchases(*HISTORY, weeks, *purchase.params).alias("purchases"),
        F.col("expected_average_profit").alias("spend"))
    later = line_total(L.lifetime_clean_lines(lines.where((at >= ts_literal(cutoff)) & (at < ts_literal(end))), country))
    bought = later.groupBy("customer_id").agg(F.count_distinct("invoice").alias("invoices"),
                                              F.sum("total_price").alias("total"))
    return expected.join(bought, "customer_id", "left").groupBy("frequency").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("purchases").alias("expected_purchases"),
        F.coalesce(F.sum("invoices"), F.lit(0)).alias("actual_purchases"),
        F.coalesce(F.sum(F.col("purchases") * F.col("spend")), F.lit(0.0)).alias("expected_spend"),
        F.coalesce(F.sum("total"), F.lit(0.0)).alias("actual_spend"))


def customer_churn_risk(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                        country: str = DEFAULT_COUNTRY, months: int = 12) -> DataFrame:
    """Chance that each repeat customer has stopped buying, and the value at stake.

    ``value_if_active`` is the customer's lifetime value if they surely still
    bought; ``value_at_risk`` is the part of it that the chance of having stopped
    takes away.  Both are null where no spend can be expected.
    """
    summary, purchase, spend = fitted_customers(load(spark, tables_dir, "invoice_lines"), as_of, country)
    active = lifetime_values(*HISTORY, "monetary", purchase.params, spend.params, (months,), if_active=True)[months]
    return (summary.select("customer_id", churn_probability(*HISTORY, *purchase.params).alias("churn_probability"),
                           active.alias("value_if_active"))
            .withColumn("value_at_risk", F.col("churn_probability") * F.col("value_if_active")))
