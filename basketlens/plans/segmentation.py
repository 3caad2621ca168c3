"""RFM segmentation jobs over the invoice lines."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.functions.dates import elapsed_days, ts_literal
from basketlens.functions.rfm import label_segments, rfm_code
from basketlens.operators import cohorts
from basketlens.operators import rfm as R
from basketlens.operators.cleaning import audience_ids, segment_members
from basketlens.operators.positions import exact_positions
from basketlens.operators.ranking import quantile_bins
from basketlens.operators.segment_rules import apply_rule_set, resolve_codes
from basketlens.plans.sql_common import (RFM_LINES_SQL, rfm_metrics_sql, rfm_scores_sql,
                                         rfm_segmentation_sql, segment_case_sql)
from basketlens.session import scratch_path
from basketlens.sources.files import load
from basketlens.sources.workbook_export import export_workbooks, read_exported_workbooks

DEFAULT_AS_OF = R.DEFAULT_AS_OF


def lines_before(lines: DataFrame, cutoff: str) -> DataFrame:
    return lines.filter(F.col("invoice_date") < ts_literal(cutoff))


def rfm_metrics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer: days since last purchase, distinct invoices and total spend of clean lines."""
    return R.rfm_metrics(R.clean_for_rfm(load(spark, tables_dir, "invoice_lines")), as_of)


RFM_METRICS_SQL = rfm_metrics_sql()


def paying_customer_metrics(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM metrics of the customers whose total spend is above zero: the scored population."""
    return R.paying_customers(rfm_metrics(spark, tables_dir, as_of))


PAYING_CUSTOMER_METRICS_SQL = f"SELECT * FROM ({rfm_metrics_sql()}) WHERE monetary > 0"


def frequency_rank(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Paying customers ranked 1..n by (frequency, customer id), without gaps or ties."""
    metrics = paying_customer_metrics(spark, tables_dir, as_of)
    return (exact_positions(metrics.select("customer_id", "frequency"), "frequency", (), ["customer_id"])
            .select("customer_id", "frequency", F.col("_pos").alias("rank")))


FREQUENCY_RANK_SQL = f"""
SELECT customer_id, frequency, row_number() OVER (ORDER BY frequency, customer_id) AS rank
FROM ({PAYING_CUSTOMER_METRICS_SQL})"""


def rfm_scores(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Quintile scores and the two-digit RFM code of paying customers."""
    metrics = paying_customer_metrics(spark, tables_dir, as_of)
    return R.rfm_scores(metrics).select(*S.SCORE_COLUMNS)


RFM_SCORES_SQL = rfm_scores_sql()


def rfm_segmentation(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The segmentation job: invoice lines to scored customers with one of ten named segments.

    The customer table is persisted, so reports and exports built on it do
    not recompute the scores.
    """
    lines = load(spark, tables_dir, "invoice_lines")
    return R.rfm_segments(lines, as_of).select(*S.SEGMENT_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)


RFM_SEGMENTATION_SQL = rfm_segmentation_sql()


def segment_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers and mean recency, frequency and spend per segment."""
    return R.segment_summary(rfm_segmentation(spark, tables_dir, as_of))


SEGMENT_SUMMARY_SQL = f"""
SELECT segment, count(*) AS customers, avg(recency) AS recency_mean, avg(frequency) AS frequency_mean,
  avg(monetary) AS monetary_mean
FROM ({RFM_SEGMENTATION_SQL}) GROUP BY segment"""


def segment_profile(spark: SparkSession, tables_dir: str, segment: str = "champions",
                    as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Mean and count of recency, frequency and spend for one segment, statistics as rows."""
    return R.segment_profile(rfm_segmentation(spark, tables_dir, as_of), segment)


SEGMENT_PROFILE_SQL = f"""
WITH s AS (SELECT * FROM ({RFM_SEGMENTATION_SQL}) WHERE segment = 'champions')
SELECT 'mean' AS statistic, avg(recency) AS recency, avg(frequency) AS frequency, avg(monetary) AS monetary FROM s
UNION ALL
SELECT 'count', CAST(count(recency) AS DOUBLE), CAST(count(frequency) AS DOUBLE), CAST(count(monetary) AS DOUBLE) FROM s"""


def segment_members_job(spark: SparkSession, tables_dir: str, segment: str = "cant_loose",
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """All scored rows of one segment, for a campaign list."""
    return segment_members(rfm_segmentation(spark, tables_dir, as_of), segment)


SEGMENT_MEMBERS_SQL = f"SELECT * FROM ({RFM_SEGMENTATION_SQL}) WHERE segment = 'cant_loose'"


def export_segment_workbooks(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                             export_path: str | None = None) -> DataFrame:
    """Write every segment's customers as spreadsheet workbooks and return them as read back.

    The workbooks replace the export at ``export_path``, by default a fresh folder under
    the shared checkpoint root.
    """
    members = R.rfm_segments(load(spark, tables_dir, "invoice_lines"), as_of).select(*S.RFM_COLUMNS, "rfm_score", "segment")
    export_path = export_path or scratch_path(spark, "segment-workbooks")
    export_workbooks(members, export_path, split_by="segment", order_by="customer_id")
    return read_exported_workbooks(spark, export_path, members.schema)


def loyal_customer_audience(spark: SparkSession, tables_dir: str, segment: str = "loyal_customers",
                            as_of: str = DEFAULT_AS_OF, output_path: str | None = None) -> DataFrame:
    """Ids of one segment as a one-column list, written as CSV and read back.

    Without ``output_path`` the list goes to a fresh folder under the shared checkpoint root.
    """
    ids = audience_ids(rfm_segmentation(spark, tables_dir, as_of), segment, "loyal_customer_id")
    path = output_path or scratch_path(spark, "audience")
    ids.write.mode("overwrite").option("header", True).csv(path)
    return spark.read.schema("loyal_customer_id bigint").option("header", True).csv(path)


LOYAL_CUSTOMER_AUDIENCE_SQL = f"""
SELECT customer_id AS loyal_customer_id FROM ({RFM_SEGMENTATION_SQL}) WHERE segment = 'loyal_customers'"""


def label_rfm_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-digit code's label under each configured rule set."""
    return resolve_codes(load(spark, tables_dir, "segment_rules"))


LABEL_RFM_CODES_SQL = """
WITH codes AS (SELECT CAST(r AS VARCHAR) || CAST(f AS VARCHAR) AS code FROM range(1, 6) t(r), range(1, 6) u(f)),
sets AS (SELECT DISTINCT rule_set FROM segment_rules),
m AS (SELECT s.rule_set, c.code, min(r.priority) AS rule_index, arg_min(r.label, r.priority) AS label
      FROM segment_rules r JOIN sets s ON r.rule_set = s.rule_set JOIN codes c ON regexp_full_match(c.code, r.pattern)
      GROUP BY s.rule_set, c.code)
SELECT s.rule_set, c.code, coalesce(m.label, c.code) AS label, CAST(m.rule_index AS INT) AS rule_index
FROM sets s CROSS JOIN codes c LEFT JOIN m ON m.rule_set = s.rule_set AND m.code = c.code"""


def rfm_segmentation_with_rule_set(spark: SparkSession, tables_dir: str, rule_set: str = "standard",
                                   as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM segmentation with segment names from a configured rule set."""
    scores = rfm_scores(spark, tables_dir, as_of)
    rules = load(spark, tables_dir, "segment_rules")
    return apply_rule_set(scores, rules, rule_set).select(*S.SEGMENT_COLUMNS)


RFM_SEGMENTATION_WITH_RULE_SET_SQL = f"""
WITH l AS (
  SELECT code, label FROM ({LABEL_RFM_CODES_SQL}) WHERE rule_set = 'standard')
SELECT s.*, coalesce(l.label, s.rfm_score) AS segment
FROM ({RFM_SCORES_SQL}) s LEFT JOIN l ON l.code = s.rfm_score"""


def market_rfm_segments(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """RFM segmentation inside every country: ranks and quintiles are taken per market.

    Country is trimmed of blanks (case kept).  A customer who bought in two
    countries is scored in each.  Equal quintile edges do not fail here.
    """
    lines = R.clean_for_rfm(load(spark, tables_dir, "invoice_lines")).withColumn("country", F.trim("country"))
    metrics = R.paying_customers(R.rfm_metrics(lines, as_of, ["country"]))
    scores = R.rfm_scores(metrics, ["country"], on_duplicate_edges="ignore")
    return (scores.withColumn("segment", label_segments("rfm_score"))
            .select("country", "customer_id", "recency", "frequency", "monetary",
                    "recency_score", "frequency_score", "monetary_score", "segment"))


MARKET_RFM_SEGMENTS_SQL = f"""
WITH m AS (
  SELECT trim(country) AS country, customer_id,
    CAST(floor((epoch_us(TIMESTAMP '2024-12-11 00:00:00') - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
    count(DISTINCT invoice) AS frequency, sum(CAST(quantity AS DOUBLE) * price) AS monetary
  FROM ({RFM_LINES_SQL})
  GROUP BY trim(country), customer_id),
p AS (
  SELECT *, count(*) OVER (PARTITION BY country) AS n,
    rank() OVER (PARTITION BY country ORDER BY recency) AS rr,
    row_number() OVER (PARTITION BY country ORDER BY frequency, customer_id) AS fr,
    rank() OVER (PARTITION BY country ORDER BY monetary) AS mr
  FROM m WHERE monetary > 0),
s AS (
  SELECT country, customer_id, recency, frequency, monetary,
    CAST(6 - (CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((5 * (rr - 1)) / (n - 1)) AS INT)) END) AS INT) AS recency_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((5 * (fr - 1)) / (n - 1)) AS INT)) END AS INT) AS frequency_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, CAST(ceil((5 * (mr - 1)) / (n - 1)) AS INT)) END AS INT) AS monetary_score
  FROM p)
SELECT country, customer_id, recency, frequency, monetary, recency_score, frequency_score, monetary_score,
  {segment_case_sql("(CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR))")} AS segment
FROM s"""


def segment_transitions(spark: SparkSession, tables_dir: str, before: str = "2024-06-11 00:00:00",
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers moving from each segment at ``before`` to each segment at ``as_of``.

    The earlier segmentation only sees lines dated before ``before``; a
    customer missing on one side is 'absent' there.
    """
    lines = load(spark, tables_dir, "invoice_lines")
    earlier = R.rfm_segments(lines_before(lines, before), before).select(
        "customer_id", F.col("segment").alias("segment_before"))
    later = R.rfm_segments(lines, as_of).select("customer_id", F.col("segment").alias("segment_after"))
    return (earlier.join(later, "customer_id", "full")
            .select(F.coalesce("segment_before", F.lit("absent")).alias("segment_before"),
                    F.coalesce("segment_after", F.lit("absent")).alias("segment_after"))
            .groupBy("segment_before", "segment_after").agg(F.count(F.lit(1)).alias("customers")))


def _transitions_sql(before: str = "2024-06-11 00:00:00", as_of: str = DEFAULT_AS_OF) -> str:
    earlier_lines = f"SELECT * FROM ({RFM_LINES_SQL}) WHERE invoice_date < TIMESTAMP '{before}'"
    return f"""
WITH a AS (SELECT customer_id, segment FROM ({rfm_segmentation_sql(before, earlier_lines)})),
b AS (SELECT customer_id, segment FROM ({rfm_segmentation_sql(as_of)}))
SELECT coalesce(a.segment, 'absent') AS segment_before, coalesce(b.segment, 'absent') AS segment_after,
  count(*) AS customers
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
GROUP BY 1, 2"""


SEGMENT_TRANSITIONS_SQL = _transitions_sql()


def month_starts(first: str, count: int) -> list[str]:
    year, month = int(first[:4]), int(first[5:7])
    out = []
    for _ in range(count):
        out.append(dt.datetime(year, month, 1).strftime("%Y-%m-%d 00:00:00"))
        month += 1
        if month == 13:
            year, month = year + 1, 1
    return out


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many customers of each first-purchase month still buy, and for how much, in each later month."""
    return cohorts.cohort_retention(R.clean_for_rfm(load(spark, tables_dir, "invoice_lines")))


COHORT_RETENTION_SQL = f"""
WITH lines AS (SELECT customer_id, date_trunc('month', invoice_date) AS month, quantity * price AS revenue
               FROM ({RFM_LINES_SQL})),
first AS (SELECT customer_id, min(month) AS cohort FROM lines GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS size FROM first GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
  count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) / any_value(size) AS retention,
  sum(revenue) AS revenue
FROM lines JOIN first USING (customer_id) JOIN sizes USING (cohort) GROUP BY cohort, month"""


def monthly_segment_counts(spark: SparkSession, tables_dir: str, first_month: str = "2023-01-01",
                           months: int = 24) -> DataFrame:
    """Customers per segment at every month start, re-segmenting on the lines before each date.

    Lines are reduced once to one row per (customer, first date index that
    includes them); running totals per customer then give each customer's
    metrics at every later date.  All dates are scored in one pass, with ranks
    and quintiles taken per date.  A date whose recency or monetary edges
    coincide yields no rows; the other dates are unaffected.
    """
    dates = month_starts(first_month, months)
    date_array = F.array(*[ts_literal(d) for d in dates])
    lines = R.clean_for_rfm(load(spark, tables_dir, "invoice_lines"))
    # Index (1-based) of the first as-of date strictly after the line; 0 when none.
    first_idx = F.array_position(F.transform(date_array, lambda d: d > F.col("invoice_date")), F.lit(True))
    lines = lines.withColumn("_k", first_idx.cast("int")).filter(F.col("_k") > 0)
    spend = F.col("quantity").cast("double") * F.col("price")
    # An invoice counts from the first date after its earliest line.
    invoices = lines.groupBy("customer_id", "invoice").agg(F.min("_k").alias("_k")) \
        .groupBy("customer_id", "_k").agg(F.count(F.lit(1)).alias("_new_invoices"))
    activity = lines.groupBy("customer_id", "_k").agg(F.max("invoice_date").alias("_last"),
                                                      F.sum(spend).alias("_spend"))
    steps = activity.join(invoices, ["customer_id", "_k"], "full").fillna(0, ["_new_invoices", "_spend"])
    per_customer = Window.partitionBy("customer_id").orderBy("_k")
    running = (steps
               .withColumn("_last", F.max("_last").over(per_customer))
               .withColumn("frequency", F.sum("_new_invoices").over(per_customer))
               .withColumn("monetary", F.sum("_spend").over(per_customer))
               .withColumn("_until", F.coalesce(F.lead("_k").over(per_customer), F.lit(len(dates) + 1))))
    at_dates = (running.withColumn("_i", F.explode(F.sequence(F.col("_k"), F.col("_until") - 1)))
                .withColumn("as_of", F.element_at(date_array, F.col("_i")))
                .withColumn("recency", elapsed_days(F.col("_last"), F.col("as_of")))
                .select("as_of", "customer_id", "recency", F.col("frequency").cast("bigint"), "monetary"))
    paying = R.paying_customers(at_dates)
    scores = R.rfm_scores(paying, ["as_of"], on_duplicate_edges="drop_group")
    return (R.segment(scores).groupBy("as_of", "segment").agg(F.count(F.lit(1)).alias("customers")))


def approx_rfm_scores(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                      relative_error: float = 0.001) -> DataFrame:
    """RFM scores from approximate quintile edges, for very large customer bases.

    Recency and monetary edges come from ``percentile_approx`` (rank error at
    most ``relative_error`` n); a value's bin is 1 plus the number of edges
    strictly below it, so equal values share a bin and bins never decrease.
    Frequency is ordered by (frequency, customer id): the frequency histogram
    (at most sqrt(2 x invoices) distinct values) places each edge exactly in
    frequency, and inside the tied frequency an approximate customer-id
    quantile places it among the tied customers.  No job fails on equal edges.
    """
    metrics = paying_customer_metrics(spark, tables_dir, as_of).persist(StorageLevel.MEMORY_AND_DISK)
    accuracy = max(1, int(round(1.0 / relative_error)))
    n = metrics.count()
    # The sketch returns the value at position ceil(p n); these p name the positions of the exact rule.
    fracs = [((i * (n - 1)) // 5 + 0.5) / max(n, 1) for i in range(1, 5)] if n else [0.5]
    edges = metrics.agg(
        F.percentile_approx("recency", fracs, accuracy).alias("r"),
        F.percentile_approx("monetary", fracs, accuracy).alias("m")).first()
    if n == 0:
        return metrics.select(*S.RFM_COLUMNS, *[F.lit(None).cast("int").alias(c) for c in
                                               ("recency_score", "frequency_score", "monetary_score")],
                              F.lit(None).cast("string").alias("rfm_score"))
    hist = sorted((row["frequency"], row["c"]) for row in
                  metrics.groupBy("frequency").agg(F.count(F.lit(1)).alias("c")).collect())
    # Edge i sits at 0-based position floor(i (n-1) / 5) of the (frequency, customer id) order.
    freq_edges = []
    for i in range(1, 5):
        target = (i * (n - 1)) // 5
        before = 0
        for value, count in hist:
            if before + count > target:
                freq_edges.append((value, target - before, count))
                break
            before += count
    tie_exprs = [F.percentile_approx(F.when(F.col("frequency") == F.lit(v), F.col("customer_id")),
                                     F.lit((off + 0.5) / cnt), accuracy).alias(f"c{j}")
                 for j, (v, off, cnt) in enumerate(freq_edges)]
    tie_ids = metrics.agg(*tie_exprs).first()

    def count_above(col, values):
        total = F.lit(0)
        for v in values:
            total = total + F.when(F.col(col) > F.lit(v), 1).otherwise(0)
        return total

    f_bin = F.lit(1)
    for j, (v, _, _) in enumerate(freq_edges):
        past = (F.col("frequency") > F.lit(v)) | \
               ((F.col("frequency") == F.lit(v)) & (F.col("customer_id") > F.lit(tie_ids[f"c{j}"])))
        f_bin = f_bin + F.when(past, 1).otherwise(0)
    if n == 1:
        r_bin = m_bin = f_bin = F.lit(1)
    else:
        r_bin = F.lit(1) + count_above("recency", edges["r"])
        m_bin = F.lit(1) + count_above("monetary", edges["m"])
    return (metrics
            .withColumn("recency_score", (F.lit(6) - r_bin).cast("int"))
            .withColumn("frequency_score", f_bin.cast("int"))
            .withColumn("monetary_score", m_bin.cast("int"))
            .withColumn("rfm_score", rfm_code("recency_score", "frequency_score"))
            .select(*S.SCORE_COLUMNS))


def export_segment_audiences(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write every segment's customer ids to a folder partitioned by segment, and read it back.

    Each run overwrites the previous export; every partition is a headed CSV
    file set.  Without ``output_path`` the export goes to a fresh folder under
    the session's shared checkpoint root.
    """
    from basketlens.sources import sinks
    from pyspark.sql import types as T
    path = output_path or scratch_path(spark, "segment-audiences")
    segments = rfm_segmentation(spark, tables_dir, as_of).select("customer_id", "segment")
    sinks.export_partitioned(segments, path, "segment")
    schema = T.StructType([T.StructField("customer_id", T.LongType()), T.StructField("segment", T.StringType())])
    return sinks.read_partitioned(spark, path, schema)


EXPORT_SEGMENT_AUDIENCES_SQL = f"SELECT customer_id, segment FROM ({RFM_SEGMENTATION_SQL})"
