"""Line-level jobs: loading, cleaning steps, quality and arrival reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.functions.dates import elapsed_days
from basketlens.operators import cancellations
from basketlens.operators import cleaning as C
from basketlens.operators.baskets import product_partners
from basketlens.operators.profiling import duplicate_report, present
from basketlens.plans.sql_common import COMPLETE_LINES_SQL
from basketlens.session import scratch_path
from basketlens.sources.files import load, read_invoice_lines, table_path


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "invoice_lines")


def load_invoice_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed lines exactly as delivered, read in parallel with a declared schema."""
    return read_invoice_lines(spark, table_path(tables_dir, "invoice_lines"))


LOAD_INVOICE_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at
FROM invoice_lines"""


def drop_incomplete_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a value in every column."""
    return C.drop_incomplete(_lines(spark, tables_dir))


DROP_INCOMPLETE_LINES_SQL = COMPLETE_LINES_SQL


def drop_cancelled_lines(spark: SparkSession, tables_dir: str, marker: str = "C") -> DataFrame:
    """Lines whose invoice does not contain the cancellation marker; null invoices stay."""
    return C.drop_cancellations(_lines(spark, tables_dir), marker)


DROP_CANCELLED_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at
FROM invoice_lines WHERE invoice IS NULL OR NOT contains(invoice, 'C')"""


def remove_cancelled_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase lines that no later cancellation took back."""
    return cancellations.remove_cancelled_purchases(_lines(spark, tables_dir))


def product_recommendations(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The products to offer with each product: those that share its invoices most often beyond chance."""
    return product_partners(C.drop_cancellations(C.drop_incomplete(_lines(spark, tables_dir))), top)


def market_lines(spark: SparkSession, tables_dir: str, country: str = C.DEFAULT_COUNTRY) -> DataFrame:
    """Lines of one country, matched exactly."""
    return C.filter_market(_lines(spark, tables_dir), country)


MARKET_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at
FROM invoice_lines WHERE country = 'United Kingdom'"""


def positive_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines with a positive quantity; prices are not filtered."""
    return C.positive_quantity(_lines(spark, tables_dir))


POSITIVE_QUANTITY_LINES_SQL = """
SELECT invoice, stock_code, description, quantity, invoice_date,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at
FROM invoice_lines WHERE quantity > 0"""


def line_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with quantity times price added as ``total_price``."""
    return C.line_total(_lines(spark, tables_dir))


LINE_TOTALS_SQL = """
WITH l AS (SELECT invoice, stock_code, description, quantity, invoice_date,
  CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at FROM invoice_lines)
SELECT *, CAST(quantity AS DOUBLE) * price AS total_price FROM l"""


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of exact copies and of re-sent copies that differ only in arrival time."""
    return duplicate_report(_lines(spark, tables_dir))


DUPLICATE_LINE_REPORT_SQL = """
WITH t AS (SELECT count(*) AS total_rows FROM invoice_lines),
d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM invoice_lines)),
l AS (SELECT count(*) AS distinct_lines FROM (SELECT DISTINCT invoice, stock_code, description, quantity,
      invoice_date, price, customer_id, country FROM invoice_lines))
SELECT total_rows, distinct_rows, distinct_lines, total_rows - distinct_rows AS exact_copies,
  distinct_rows - distinct_lines AS resent_copies FROM t, d, l"""

QUALITY_REASONS = ["missing_value", "cancelled", "non_positive_quantity", "non_positive_price", "kept"]


def quality_reason(df: DataFrame):
    """First cleaning rule that removes a line, or 'kept'."""
    return (F.when(~C.complete_row(df), F.lit("missing_value"))
            .when(C.is_cancellation(F.col("invoice")), F.lit("cancelled"))
            .when(F.col("quantity") <= 0, F.lit("non_positive_quantity"))
            .when(F.col("price") <= 0, F.lit("non_positive_price"))
            .otherwise(F.lit("kept")))


def invoice_line_quality(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Lines, customers and spend per first failing cleaning rule.

    The failing lines are written with their reason to ``quarantine_path``, by
    default a fresh folder under the shared checkpoint root.
    """
    lines = _lines(spark, tables_dir)
    tagged = lines.withColumn("reason", quality_reason(lines))
    tagged.filter(F.col("reason") != "kept").write.mode("overwrite").partitionBy("reason") \
        .parquet(quarantine_path or scratch_path(spark, "rejected-lines"))
    spend = F.when(present(lines, "quantity") & present(lines, "price"),
                   F.col("quantity").cast("double") * F.col("price"))
    return tagged.groupBy("reason").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum(spend).alias("spend"))


INVOICE_LINE_QUALITY_SQL = f"""
WITH l AS (SELECT *, CASE
    WHEN NOT (invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL AND quantity IS NOT NULL
      AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) AND customer_id IS NOT NULL
      AND country IS NOT NULL AND ingested_at IS NOT NULL) THEN 'missing_value'
    WHEN contains(invoice, 'C') THEN 'cancelled'
    WHEN quantity <= 0 THEN 'non_positive_quantity'
    WHEN price <= 0 THEN 'non_positive_price'
    ELSE 'kept' END AS reason FROM invoice_lines)
SELECT reason, count(*) AS lines, count(DISTINCT customer_id) AS customers,
  sum(CASE WHEN quantity IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
      THEN CAST(quantity AS DOUBLE) * price END) AS spend
FROM l GROUP BY reason"""


def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of arrival delay in whole days, with cumulative shares.

    The cumulative window runs over one row per distinct delay, a table with
    one row per day of delay, not per line.
    """
    lines = _lines(spark, tables_dir)
    per_day = (lines.withColumn("lateness_days", elapsed_days("invoice_date", "ingested_at"))
               .groupBy("lateness_days").agg(F.count(F.lit(1)).alias("lines")))
    everything = Window.partitionBy(F.lit(0))
    running = everything.orderBy("lateness_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("lines").over(everything)
    return per_day.select("lateness_days", "lines", (F.col("lines") / total).alias("share"),
                          (F.sum("lines").over(running) / total).alias("cumulative_share"))


ARRIVAL_LATENESS_PROFILE_SQL = """
WITH d AS (SELECT CAST(floor((epoch_us(ingested_at) - epoch_us(invoice_date)) / 86400000000.0) AS BIGINT) AS lateness_days,
           count(*) AS lines FROM invoice_lines GROUP BY 1)
SELECT lateness_days, lines, lines / sum(lines) OVER () AS share,
  sum(lines) OVER (ORDER BY lateness_days) / sum(lines) OVER () AS cumulative_share FROM d"""


def latest_invoice_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest invoice timestamps of all lines, to choose the as-of date."""
    return _lines(spark, tables_dir).agg(F.min("invoice_date").alias("earliest"),
                                         F.max("invoice_date").alias("latest"))


LATEST_INVOICE_TIME_SQL = "SELECT min(invoice_date) AS earliest, max(invoice_date) AS latest FROM invoice_lines"


def preview_source_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A quick look at n rows; the limit stops the scan early (and is pushed to JDBC sources)."""
    return _lines(spark, tables_dir).limit(n)


def list_source_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register every table of the folder as a view and list the catalog's namespaces and tables."""
    from basketlens.sources.catalog import list_tables, register_folder
    register_folder(spark, tables_dir)
    return list_tables(spark)
