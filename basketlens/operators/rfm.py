"""RFM: per-customer recency, frequency and monetary value, quintile scores and segments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import elapsed_days, ts_literal
from basketlens.functions.rfm import STANDARD_SEGMENTS, label_segments, rfm_code
from basketlens.operators.cleaning import drop_cancellations, drop_incomplete, positive_spenders
from basketlens.operators.ranking import BinSpec, quantile_bins_many

DEFAULT_AS_OF = "2024-12-11 00:00:00"
QUINTILES = 5


def clean_for_rfm(lines: DataFrame) -> DataFrame:
    """Complete lines of non-cancelled invoices; repeats stay and count."""
    return drop_cancellations(drop_incomplete(lines))


def rfm_metrics(lines: DataFrame, as_of: str = DEFAULT_AS_OF, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per customer (and group): whole days since the last purchase, distinct invoices, total spend.

    Expects cleaned lines.  The aggregation is partial on each map side, and
    the distinct invoice count is planned as a (customer, invoice) pre-aggregation,
    so one customer holding a large share of the lines does not end up as one
    huge group in a single task.
    """
    keys = list(group_cols) + ["customer_id"]
    return (lines.groupBy(*keys).agg(
        F.max("invoice_date").alias("_last"),
        F.count_distinct("invoice").alias("frequency"),
        F.sum(F.col("quantity").cast("double") * F.col("price")).alias("monetary"))
        .select(*keys, elapsed_days(F.col("_last"), ts_literal(as_of)).alias("recency"),
                "frequency", "monetary"))


def paying_customers(metrics: DataFrame) -> DataFrame:
    return positive_spenders(metrics)


def rfm_scores(metrics: DataFrame, group_cols: Sequence[str] = (), on_duplicate_edges: str = "raise") -> DataFrame:
    """Quintile scores 1..5 and the two-digit code for paying customers.

    recency_score = 6 - bin (recent is high); frequency bins use the rank by
    (frequency, customer id), so equal frequencies may score differently;
    monetary bins let equal values share a bin.
    """
    group_cols = list(group_cols)
    keys = ["customer_id"]
    # The scores read the customer table a few times (sketch, histogram, binning).
    metrics = metrics.persist(StorageLevel.MEMORY_AND_DISK)
    specs = [BinSpec("recency", "recency_score", on_duplicate_edges=on_duplicate_edges, descending_labels=True),
             BinSpec("frequency", "frequency_score", by_row=True, on_duplicate_edges="ignore"),
             BinSpec("monetary", "monetary_score", on_duplicate_edges=on_duplicate_edges)]
    scored = quantile_bins_many(metrics, specs, QUINTILES, keys, group_cols)
    return scored.withColumn("rfm_score", rfm_code("recency_score", "frequency_score"))


def segment(scores: DataFrame, rules=STANDARD_SEGMENTS) -> DataFrame:
    """Add the segment name of each RFM code; an unmatched code is kept as its own name."""
    return scores.withColumn("segment", label_segments("rfm_score", rules))


def rfm_segments(lines: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Invoice lines to scored, labelled paying customers."""
    metrics = paying_customers(rfm_metrics(clean_for_rfm(lines), as_of))
    return segment(rfm_scores(metrics))


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment."""
    return segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("recency").alias("recency_mean"),
        F.avg("frequency").alias("frequency_mean"),
        F.avg("monetary").alias("monetary_mean"))


def segment_profile(segments: DataFrame, name: str) -> DataFrame:
    """Mean and count of the three metrics for one segment, statistics as rows."""
    members = segments.filter(F.col("segment") == F.lit(name))
    agg = members.agg(
        F.avg("recency").alias("m_r"), F.avg("frequency").alias("m_f"), F.avg("monetary").alias("m_m"),
        F.count("recency").alias("c_r"), F.count("frequency").alias("c_f"), F.count("monetary").alias("c_m"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("mean").alias("statistic"), F.col("m_r").alias("recency"),
                 F.col("m_f").alias("frequency"), F.col("m_m").alias("monetary")),
        F.struct(F.lit("count").alias("statistic"), F.col("c_r").cast("double").alias("recency"),
                 F.col("c_f").cast("double").alias("frequency"), F.col("c_m").cast("double").alias("monetary")),
    )).alias("s")).select("s.*")
