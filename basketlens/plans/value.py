"""Customer value jobs: scoring, the end-to-end value job, tiers, top lists and merges."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.dates import ts_literal
from basketlens.operators import lifetime as L
from basketlens.operators import rfm as R
from basketlens.operators import scoring as SC
from basketlens.operators import workbook as W
from basketlens.operators.cleaning import DEFAULT_COUNTRY
from basketlens.operators.fitting import PurchaseModel, SpendModel, fit_purchase, fit_spend
from basketlens.session import scratch_path
from basketlens.sources import sinks
from basketlens.sources.files import load

DEFAULT_AS_OF = L.DEFAULT_AS_OF
BEFORE = "2024-06-11 00:00:00"


def score_summary(summary: DataFrame, purchase_params=SC.DEFAULT_PURCHASE_PARAMS,
                  spend_params=SC.DEFAULT_SPEND_PARAMS, months: int = 12) -> DataFrame:
    """Expected spend, CLV over ``months`` and A-D tier for each summarised customer."""
    scored = SC.with_expected_spend(summary, spend_params)
    scored = SC.with_lifetime_values(scored, (months,), purchase_params, spend_params, names=["clv"])
    # Tiering reads the scores several times (range sampling, ranking, edges): compute them once.
    scored = scored.persist(StorageLevel.MEMORY_AND_DISK)
    return SC.value_tiers(scored).select(*S.VALUE_COLUMNS)


def score_customer_values(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                          country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Value table at the given parameters: expected spend, 12-month CLV and tier per customer."""
    summary = L.lifetime_summary(load(spark, tables_dir, "invoice_lines"), as_of, country)
    return score_summary(summary).persist(StorageLevel.MEMORY_AND_DISK)


def fitted_customers(lines: DataFrame, as_of: str = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY,
                     purchase_penalty: float = 0.001,
                     spend_penalty: float = 0.01) -> tuple[DataFrame, PurchaseModel, SpendModel]:
    """The repeat customers of one country with both models fitted to them.

    The summary is written once to the shared checkpoint storage, from where
    the fits and later forecasts read it.
    """
    summary = sinks.stored(L.lifetime_summary(lines, as_of, country), "customer-summary")
    return summary, fit_purchase(summary, purchase_penalty)[()], fit_spend(summary, spend_penalty)[()]


def customer_value(lines: DataFrame, as_of: str = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY,
                   months: int = 12, purchase_penalty: float = 0.001, spend_penalty: float = 0.01,
                   model_path: str | None = None) -> tuple[DataFrame, PurchaseModel, SpendModel]:
    """Invoice lines to fitted models and the tiered value table.

    With ``model_path`` the two models are saved under it.
    """
    summary, purchase, spend = fitted_customers(lines, as_of, country, purchase_penalty, spend_penalty)
    if model_path:
        purchase.save(lines.sparkSession, f"{model_path}/purchase")
        spend.save(lines.sparkSession, f"{model_path}/spend")
    values = score_summary(summary, purchase.params, spend.params, months).persist(StorageLevel.MEMORY_AND_DISK)
    return values, purchase, spend


def customer_lifetime_value(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            country: str = DEFAULT_COUNTRY, months: int = 12,
                            model_path: str | None = None, value_table: str | None = None) -> DataFrame:
    """The value job: lines to fitted purchase and spend models, CLV and A-D tiers.

    Both models are saved under ``model_path`` and the result replaces
    ``value_table``; each is by default a fresh folder under the shared
    checkpoint root.  Returns the table as read back.
    """
    value_table = value_table or scratch_path(spark, "customer-values")
    values, _, _ = customer_value(load(spark, tables_dir, "invoice_lines"), as_of, country, months,
                                  model_path=model_path or scratch_path(spark, "models"))
    sinks.replace_table(values.withColumn("customer_id", F.col("customer_id").cast("bigint"))
                        .select(*S.VALUE_COLUMNS), value_table)
    values.unpersist()
    return sinks.read_table(spark, value_table)


def score_with_saved_models(spark: SparkSession, tables_dir: str, model_path: str | None = None,
                            as_of: str = DEFAULT_AS_OF, country: str = DEFAULT_COUNTRY,
                            fitted_before: str = BEFORE, value_table: str | None = None) -> DataFrame:
    """Every forecast for today's customers from models saved earlier, without refitting.

    Without ``model_path`` an earlier run is made first: it fits the lines dated
    before ``fitted_before`` and saves both models.  Fails when ``model_path``
    holds no models.  The forecasts replace ``value_table`` and are read back.
    """
    lines = load(spark, tables_dir, "invoice_lines")
    if model_path is None:
        model_path = scratch_path(spark, "models")
        earlier = lines.filter(F.col("invoice_date") < ts_literal(fitted_before))
        customer_value(earlier, fitted_before, country, model_path=model_path)[0].unpersist()
    purchase = PurchaseModel.load(spark, f"{model_path}/purchase").params
    spend = SpendModel.load(spark, f"{model_path}/spend").params
    scored = SC.with_expected_spend(L.lifetime_summary(lines, as_of, country), spend)
    scored = SC.with_expected_purchases(scored, (4.0, 48.0), purchase)
    scored = SC.with_lifetime_values(scored, (1, 6, 12), purchase, spend).persist(StorageLevel.MEMORY_AND_DISK)
    value_table = value_table or scratch_path(spark, "customer-forecasts")
    sinks.replace_table(SC.value_tiers(scored, value_col="clv_12m").select(
        *S.SUMMARY_COLUMNS, "expected_average_profit", "expected_4w", "expected_48w", "clv_1m", "clv_6m", "clv_12m",
        "segment"), value_table)
    scored.unpersist()
    return sinks.read_table(spark, value_table)


def write_customer_value_table(spark: SparkSession, tables_dir: str, value_table: str | None = None) -> DataFrame:
    """Replace the value table with the latest value rows and return the table as read back."""
    return customer_lifetime_value(spark, tables_dir, value_table=value_table)


def value_tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean and sum of every measure per value tier."""
    values = score_customer_values(spark, tables_dir)
    measures = ["recency", "tenure", "frequency", "monetary", "expected_average_profit", "clv"]
    aggs = [F.count(F.lit(1)).alias("customers")]
    for m in measures:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.sum(m).alias(f"{m}_sum")]
    return values.filter(F.col("segment").isNotNull()).groupBy("segment").agg(*aggs)


def top_expected_spend(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Customers with the highest expected spend per purchase."""
    values = score_customer_values(spark, tables_dir)
    return SC.top_by(values, "expected_average_profit", n).select(
        "rank", "customer_id", "frequency", "monetary", "expected_average_profit")


def top_lifetime_value(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n highest-CLV customers for each horizon of 1, 6 and 12 months."""
    summary = L.lifetime_summary(load(spark, tables_dir, "invoice_lines"))
    scored = SC.with_lifetime_values(summary).persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    for months in (1, 6, 12):
        top = SC.top_by(scored.withColumn("clv", F.col(f"clv_{months}m")), "clv", n).select(
            F.lit(months).alias("months"), "rank", *S.SUMMARY_COLUMNS, "clv")
        out = top if out is None else out.unionByName(top)
    return out


def top_expected_purchases(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The n customers expected to buy most often in the next 4 and 48 weeks."""
    summary = L.lifetime_summary(load(spark, tables_dir, "invoice_lines"))
    scored = SC.with_expected_purchases(summary, (4.0, 48.0)).persist(StorageLevel.MEMORY_AND_DISK)
    out = None
    for weeks in (4, 48):
        top = SC.top_by(scored.withColumn("expected_purchases", F.col(f"expected_{weeks}w")),
                        "expected_purchases", n).select(
            F.lit(weeks).alias("weeks"), "rank", "customer_id", "frequency", "recency", "tenure",
            "expected_purchases")
        out = top if out is None else out.unionByName(top)
    return out


def merge_snapshot(stored: DataFrame, new: DataFrame, as_of: str) -> DataFrame:
    """Upsert ``new`` (customer_id, clv, segment) into ``stored`` (the same plus as_of, stale).

    Customers in the new snapshot take its values, the new as-of date and
    stale false; customers only in the stored table keep their values and
    as-of date, marked stale.  Merging the same snapshot again gives the same
    table, so a rerun after a stop is harmless.
    """
    incoming = new.select("customer_id", F.col("clv").alias("_clv"), F.col("segment").alias("_segment"),
                          F.lit(True).alias("_in_new"))
    fresh = F.coalesce(F.col("_in_new"), F.lit(False))
    return stored.join(incoming, "customer_id", "full").select(
        "customer_id",
        F.when(fresh, F.col("_clv")).otherwise(F.col("clv")).alias("clv"),
        F.when(fresh, F.col("_segment")).otherwise(F.col("segment")).alias("segment"),
        F.when(fresh, ts_literal(as_of)).otherwise(F.col("as_of")).alias("as_of"),
        (~fresh).alias("stale"))


def merge_customer_values(spark: SparkSession, tables_dir: str, before: str = BEFORE, as_of: str = DEFAULT_AS_OF,
                          value_table: str | None = None) -> DataFrame:
    """Merge the new value snapshot into the table holding the older one.

    The older snapshot scores the lines dated before ``before`` at that date;
    the new one scores all lines at ``as_of``.  The merge reads the last
    committed version of ``value_table`` (by default a fresh one under the
    shared checkpoint root), which it seeds with the older snapshot when empty,
    and commits the merged result as a new version.
    """
    lines = load(spark, tables_dir, "invoice_lines")
    old = score_summary(L.lifetime_summary(lines.filter(F.col("invoice_date") < ts_literal(before)), before))
    seed = old.select("customer_id", "clv", "segment", ts_literal(before).alias("as_of"), F.lit(False).alias("stale"))
    new = score_summary(L.lifetime_summary(lines, as_of)).select("customer_id", "clv", "segment")
    value_table = value_table or scratch_path(spark, "merged-values")
    if sinks.latest_version(spark, value_table) is None:
        sinks.replace_table(seed, value_table)
    merged = merge_snapshot(sinks.read_table(spark, value_table), new, as_of)
    sinks.replace_table(merged, value_table)
    return sinks.read_table(spark, value_table)


def _segments_and_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = load(spark, tables_dir, "invoice_lines")
    segments = R.rfm_segments(lines, DEFAULT_AS_OF).select("customer_id", "segment", "monetary")
    tiers = score_summary(L.lifetime_summary(lines)).select("customer_id", F.col("segment").alias("tier"), "clv")
    return segments.join(tiers, "customer_id", "inner")


def segment_tier_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers, CLV and RFM spend per (RFM segment, value tier) pair."""
    return _segments_and_tiers(spark, tables_dir).groupBy("segment", "tier").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("clv").alias("clv_sum"), F.sum("monetary").alias("monetary_sum"))


def campaign_audience_by_tier(spark: SparkSession, tables_dir: str, segment: str = "champions", tier: str = "A",
                              output_path: str | None = None) -> DataFrame:
    """Ids, CLV and RFM spend of the customers in one RFM segment and one value tier."""
    audience = (_segments_and_tiers(spark, tables_dir)
                .filter((F.col("segment") == F.lit(segment)) & (F.col("tier") == F.lit(tier)))
                .select("customer_id", "clv", "monetary"))
    path = output_path or scratch_path(spark, "campaign-audience")
    sinks.write_list(audience, path)
    return spark.read.schema("customer_id bigint, clv double, monetary double").option("header", True).csv(path)


def combined_customer_table(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-01 00:00:00",
                            country: str = DEFAULT_COUNTRY, customer_table: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """One customer table from shop lines and branch workbooks: RFM segment, 12-month value and value tier.

    Copies of a shop line are dropped, and so are worksheet rows that fail
    validation, which go to ``quarantine_path`` by reason.  A line found in both
    sources counts twice.  Customers outside ``country``, or with one purchase,
    have no value or tier.  The result replaces ``customer_table`` once complete;
    both paths are by default fresh folders under the shared checkpoint root.
    """
    parsed = W.parse_sheet_rows(load(spark, tables_dir, "sheet_rows"))
    W.rejected_rows(parsed).write.mode("append").partitionBy("reason").parquet(
        quarantine_path or scratch_path(spark, "rejected-rows"))
    shop = load(spark, tables_dir, "invoice_lines").select(*S.LINE_FIELDS).distinct()
    lines = sinks.stored(shop.unionByName(W.valid_lines(parsed).select(*S.LINE_FIELDS)), "combined-lines")
    values = customer_value(lines, as_of, country)[0].select("customer_id", "clv", F.col("segment").alias("value_tier"))
    segments = R.rfm_segments(lines, as_of).select("customer_id", "recency", "frequency", "monetary", "rfm_score",
                                                   "segment")
    customer_table = customer_table or scratch_path(spark, "customers")
    sinks.replace_table(segments.join(values, "customer_id", "left"), customer_table)
    values.unpersist()
    return sinks.read_table(spark, customer_table)
