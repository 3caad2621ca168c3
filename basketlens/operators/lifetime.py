"""Lines to the lifetime models' input: cleaning, outlier capping and the per-customer summary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import days_to_weeks, elapsed_days, ts_literal
from basketlens.operators import cleaning as C
from basketlens.operators.ranking import exact_quantiles

FENCE_LOW = 0.01
FENCE_HIGH = 0.99
FENCE_K = 1.5
DEFAULT_AS_OF = "2024-12-11 00:00:00"


def lifetime_clean_lines(lines: DataFrame, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """One country's complete, non-cancelled lines with a positive quantity."""
    return C.positive_quantity(C.drop_cancellations(C.drop_incomplete(C.filter_market(lines, country))))


def outlier_fences(lines: DataFrame, columns: Sequence[str] = ("quantity", "price"), lo: float = FENCE_LOW,
                   hi: float = FENCE_HIGH, k: float = FENCE_K) -> DataFrame:
    """q_lo - k d and q_hi + k d with d = q_hi - q_lo, from exact interpolated quantiles."""
    q = exact_quantiles(lines, list(columns), (lo, hi), ("q_low", "q_high"))
    d = F.col("q_high") - F.col("q_low")
    return q.select("column_name", "q_low", "q_high", (F.col("q_low") - k * d).alias("low_fence"),
                    (F.col("q_high") + k * d).alias("up_fence"))


def cap_outliers(lines: DataFrame, fences: DataFrame, columns: Sequence[str] = ("quantity", "price")) -> DataFrame:
    """Clamp each column to its fences, keeping every row; capped columns become doubles.

    The fences are one row per column, pivoted to a single row and broadcast.
    """
    wide = fences.agg(*[F.max(F.when(F.col("column_name") == c, F.col(f))).alias(f"_{f}_{c}")
                        for c in columns for f in ("low_fence", "up_fence")])
    out = lines.withColumn("_fence_key", F.lit(0)).join(
        F.broadcast(wide.withColumn("_fence_key", F.lit(0))), "_fence_key").drop("_fence_key")
    for c in columns:
        out = out.withColumn(c, C.clamp(F.col(c).cast("double"), F.col(f"_low_fence_{c}"), F.col(f"_up_fence_{c}")))
    return out.drop(*[f"_{f}_{c}" for c in columns for f in ("low_fence", "up_fence")])


def lifetime_lines(lines: DataFrame, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Cleaned, capped lines of one country with their line totals."""
    clean = lifetime_clean_lines(lines, country).drop("ingested_at")
    capped = cap_outliers(clean, outlier_fences(clean))
    return C.line_total(capped)


def customer_spans(lines: DataFrame, as_of: str = DEFAULT_AS_OF, spend_col: str = "total_price") -> DataFrame:
    """Per customer: days first-to-last purchase, days from first purchase to as_of, invoices and spend."""
    agg = lines.groupBy("customer_id").agg(
        F.min("invoice_date").alias("_first"), F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"), F.sum(spend_col).alias("_spend"))
    return agg.select("customer_id",
                      elapsed_days("_first", "_last").alias("_span_days"),
                      elapsed_days(F.col("_first"), ts_literal(as_of)).alias("_age_days"),
                      "frequency", "_spend")


def lifetime_summary(lines: DataFrame, as_of: str = DEFAULT_AS_OF, country: str = C.DEFAULT_COUNTRY,
                     repeat_frequency: bool = False) -> DataFrame:
    """Per repeat customer: recency and tenure in weeks, invoices and spend per invoice.

    ``repeat_frequency=True`` reports frequency as repeat purchases (invoices
    minus one), the textbook convention; rows and other values are unchanged.
    """
    spans = customer_spans(lifetime_lines(lines, country), as_of)
    summary = (spans.select(
        "customer_id", days_to_weeks("_span_days").alias("recency"), days_to_weeks("_age_days").alias("tenure"),
        F.col("frequency").cast("bigint").alias("frequency"),
        (F.col("_spend") / F.col("frequency")).alias("monetary"))
        .filter(F.col("monetary") > 0).filter(F.col("frequency") > 1))
    if repeat_frequency:
        summary = summary.withColumn("frequency", F.col("frequency") - 1)
    return summary


INPUT_REASONS = ["missing_value", "non_positive_monetary", "recency_after_tenure", "single_purchase"]


def history_reason(df: DataFrame):
    """First check a purchase history fails, or null when the models can take it."""
    missing = F.col("tenure").isNull() | F.col("monetary").isNull() | F.isnan("tenure") | F.isnan("monetary") | \
        F.col("recency").isNull() | F.col("frequency").isNull()
    return (F.when(missing, F.lit("missing_value"))
            .when(F.col("monetary") <= 0, F.lit("non_positive_monetary"))
            .when((F.col("recency") > F.col("tenure")) | (F.col("recency") < 0), F.lit("recency_after_tenure"))
            .when(F.col("frequency") < 2, F.lit("single_purchase")))


def distinct_histories(histories: DataFrame) -> DataFrame:
    """Distinct rows with the number of copies of each."""
    return histories.groupBy(*histories.columns).agg(F.count(F.lit(1)).alias("copies"))


def usable_histories(histories: DataFrame) -> DataFrame:
    """One row per distinct usable history: the rows every model query fits and scores."""
    distinct = distinct_histories(histories)
    return distinct.filter(history_reason(distinct).isNull()).drop("copies")
