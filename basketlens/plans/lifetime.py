"""Lifetime-model jobs: model input from lines, input checks, likelihoods, fits and forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import lifetime as L
from basketlens.operators import scoring as SC
from basketlens.operators.cleaning import DEFAULT_COUNTRY
from basketlens.operators.estimators import AverageSpendEstimator, LogLikelihoodEvaluator, PurchaseHistoryEstimator
from basketlens.operators.fitting import fit_purchase, fit_spend
from basketlens.plans.sql_common import COMPLETE_LINES_SQL
from basketlens.session import scratch_path
from basketlens.sources import sinks
from basketlens.sources.files import load

DEFAULT_AS_OF = L.DEFAULT_AS_OF


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "invoice_lines")


def outlier_fences(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Fences of quantity and price over the lines that enter the lifetime model."""
    return L.outlier_fences(L.lifetime_clean_lines(_lines(spark, tables_dir), country))


LIFETIME_CLEAN_SQL = f"""
SELECT * FROM ({COMPLETE_LINES_SQL})
WHERE country = 'United Kingdom' AND NOT contains(invoice, 'C') AND quantity > 0"""

OUTLIER_FENCES_SQL = f"""
WITH c AS ({LIFETIME_CLEAN_SQL}),
q AS (SELECT 'quantity' AS column_name, quantile_cont(CAST(quantity AS DOUBLE), 0.01) AS q_low,
             quantile_cont(CAST(quantity AS DOUBLE), 0.99) AS q_high FROM c
      UNION ALL SELECT 'price', quantile_cont(price, 0.01), quantile_cont(price, 0.99) FROM c)
SELECT column_name, q_low, q_high, q_low - 1.5 * (q_high - q_low) AS low_fence,
  q_high + 1.5 * (q_high - q_low) AS up_fence FROM q"""


def lifetime_lines(spark: SparkSession, tables_dir: str, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Cleaned, capped lines of one country with line totals."""
    return L.lifetime_lines(_lines(spark, tables_dir), country)


LIFETIME_LINES_SQL = f"""
WITH c AS ({LIFETIME_CLEAN_SQL}),
f AS (SELECT column_name, low_fence, up_fence FROM ({OUTLIER_FENCES_SQL})),
fq AS (SELECT low_fence AS lo, up_fence AS hi FROM f WHERE column_name = 'quantity'),
fp AS (SELECT low_fence AS lo, up_fence AS hi FROM f WHERE column_name = 'price'),
k AS (
  SELECT invoice, stock_code, description,
    CASE WHEN quantity < fq.lo THEN fq.lo WHEN quantity > fq.hi THEN fq.hi ELSE CAST(quantity AS DOUBLE) END AS quantity,
    invoice_date,
    CASE WHEN price < fp.lo THEN fp.lo WHEN price > fp.hi THEN fp.hi ELSE price END AS price,
    customer_id, country
  FROM c, fq, fp)
SELECT *, quantity * price AS total_price FROM k"""


def lifetime_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                     country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per repeat customer: recency and tenure in weeks, invoices and spend per invoice."""
    return L.lifetime_summary(_lines(spark, tables_dir), as_of, country)


def lifetime_summary_sql(as_of: str = DEFAULT_AS_OF, frequency_offset: int = 0) -> str:
    return f"""
WITH s AS (
  SELECT customer_id,
    CAST(floor((epoch_us(max(invoice_date)) - epoch_us(min(invoice_date))) / 86400000000.0) AS BIGINT) / 7.0 AS recency,
    CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(min(invoice_date))) / 86400000000.0) AS BIGINT) / 7.0 AS tenure,
    count(DISTINCT invoice) AS frequency, sum(total_price) / count(DISTINCT invoice) AS monetary
  FROM ({LIFETIME_LINES_SQL}) GROUP BY customer_id)
SELECT customer_id, recency, tenure, frequency - {frequency_offset} AS frequency, monetary
FROM s WHERE monetary > 0 AND frequency > 1"""


LIFETIME_SUMMARY_SQL = lifetime_summary_sql()


def repeat_purchase_summary(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF,
                            country: str = DEFAULT_COUNTRY) -> DataFrame:
    """The lifetime summary with frequency as repeat purchases (invoices minus one)."""
    return L.lifetime_summary(_lines(spark, tables_dir), as_of, country, repeat_frequency=True)


REPEAT_PURCHASE_SUMMARY_SQL = lifetime_summary_sql(frequency_offset=1)


def usable_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct purchase histories the lifetime models can take."""
    return L.usable_histories(load(spark, tables_dir, "purchase_histories"))


USABLE_HISTORIES_SQL = """
SELECT DISTINCT * FROM purchase_histories
WHERE tenure IS NOT NULL AND monetary IS NOT NULL AND NOT isnan(tenure) AND NOT isnan(monetary)
  AND recency IS NOT NULL AND frequency IS NOT NULL
  AND monetary > 0 AND recency >= 0 AND recency <= tenure AND frequency >= 2"""


def model_input_validation(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Distinct purchase histories the models cannot take, with the first failing check.

    The rejected rows are written, partitioned by reason, to ``quarantine_path``,
    by default a fresh folder under the shared checkpoint root.
    """
    histories = load(spark, tables_dir, "purchase_histories")
    distinct = L.distinct_histories(histories)
    tagged = distinct.withColumn("reason", L.history_reason(distinct)).filter(F.col("reason").isNotNull())
    path = quarantine_path or scratch_path(spark, "rejected-histories")
    tagged.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.schema(tagged.schema).parquet(path).select("customer_id", "reason", "copies")


MODEL_INPUT_VALIDATION_SQL = """
WITH d AS (SELECT customer_id, frequency, recency, tenure, monetary, country, count(*) AS copies
           FROM purchase_histories GROUP BY ALL),
r AS (SELECT customer_id, copies, CASE
    WHEN tenure IS NULL OR monetary IS NULL OR isnan(tenure) OR isnan(monetary) OR recency IS NULL
         OR frequency IS NULL THEN 'missing_value'
    WHEN monetary <= 0 THEN 'non_positive_monetary'
    WHEN recency > tenure OR recency < 0 THEN 'recency_after_tenure'
    WHEN frequency < 2 THEN 'single_purchase' END AS reason FROM d)
SELECT customer_id, reason, copies FROM r WHERE reason IS NOT NULL"""


def purchase_log_likelihood(spark: SparkSession, tables_dir: str, r: float = 0.243, alpha: float = 4.414,
                            a: float = 0.793, b: float = 2.426) -> DataFrame:
    """Per-customer BG/NBD log-likelihood at given parameters."""
    return SC.with_purchase_log_likelihood(usable_histories(spark, tables_dir), (r, alpha, a, b)) \
        .select("customer_id", "ll")


PURCHASE_LOG_LIKELIHOOD_SQL = f"""
WITH u AS ({USABLE_HISTORIES_SQL}), p AS (SELECT 0.243 AS r, 4.414 AS alpha, 0.793 AS a, 2.426 AS b)
SELECT customer_id,
  lgamma(r + frequency) - lgamma(r) + r * ln(alpha) + lgamma(a + b) + lgamma(b + frequency) - lgamma(b)
  - lgamma(a + b + frequency)
  + CASE WHEN frequency > 0 THEN
      greatest(-(r + frequency) * ln(alpha + tenure), ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency))
      + ln(1 + exp(least(-(r + frequency) * ln(alpha + tenure), ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency))
                    - greatest(-(r + frequency) * ln(alpha + tenure), ln(a) - ln(b + frequency - 1) - (r + frequency) * ln(alpha + recency))))
    ELSE -(r + frequency) * ln(alpha + tenure) END AS ll
FROM u, p"""


def spend_log_likelihood(spark: SparkSession, tables_dir: str, p: float = 6.25, q: float = 3.74,
                         v: float = 15.44) -> DataFrame:
    """Per-customer Gamma-Gamma log-likelihood at given parameters."""
    return SC.with_spend_log_likelihood(usable_histories(spark, tables_dir), (p, q, v)).select("customer_id", "ll")


SPEND_LOG_LIKELIHOOD_SQL = f"""
WITH u AS ({USABLE_HISTORIES_SQL}), g AS (SELECT 6.25 AS p, 3.74 AS q, 15.44 AS v)
SELECT customer_id,
  lgamma(p * frequency + q) - lgamma(p * frequency) - lgamma(q) + q * ln(v) + (p * frequency - 1) * ln(monetary)
  + p * frequency * ln(frequency) - (p * frequency + q) * ln(frequency * monetary + v) AS ll
FROM u, g"""


def fit_purchase_model(spark: SparkSession, tables_dir: str, penalty: float = 0.001,
                       model_path: str | None = None) -> DataFrame:
    """Penalised BG/NBD fit over all usable histories; one row of parameters.

    Raises when the search does not converge.  The fitted model is saved to
    ``model_path`` (by default a fresh folder under the shared checkpoint
    root), from where ``PurchaseModel.load`` reads it.
    """
    histories = usable_histories(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_purchase(histories, penalty)[()]
    histories.unpersist()
    model.save(spark, model_path or scratch_path(spark, "purchase-model"))
    return spark.createDataFrame([(model.r, model.alpha, model.a, model.b, model.customers)],
                                 "r double, alpha double, a double, b double, customers bigint")


def fit_spend_model(spark: SparkSession, tables_dir: str, penalty: float = 0.01,
                    model_path: str | None = None) -> DataFrame:
    """Penalised Gamma-Gamma fit over all usable histories; one row of parameters (warns when q <= 1)."""
    histories = usable_histories(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_spend(histories, penalty)[()]
    histories.unpersist()
    model.save(spark, model_path or scratch_path(spark, "spend-model"))
    return spark.createDataFrame([(model.p, model.q, model.v, model.customers)],
                                 "p double, q double, v double, customers bigint")


def choose_model_penalties(spark: SparkSession, tables_dir: str, penalties: Sequence[float] = (0.0001, 0.001, 0.01, 0.1),
                           folds: int = 5, model_path: str | None = None) -> DataFrame:
    """How well each penalty's models predict customers they have not seen, and the penalty chosen.

    A customer's fold is their id modulo ``folds``.  ``held_out_ll`` is the mean
    log-likelihood of all customers under the models fitted without their fold.  The
    two models fitted on all customers at the chosen penalties are saved under
    ``model_path`` (by default a fresh folder under the shared checkpoint root) and
    can be loaded as Spark ML models.  A fit that does not converge fails the job.
    """
    histories = sinks.stored(usable_histories(spark, tables_dir).withColumn(
        "fold", F.pmod("customer_id", F.lit(folds)).cast("int")), "histories")
    model_path, customers, rows = model_path or scratch_path(spark, "chosen-models"), histories.count(), []
    for name, estimator in (("purchase", PurchaseHistoryEstimator()), ("spend", AverageSpendEstimator())):
        grid = ParamGridBuilder().addGrid(estimator.penalty, sorted(penalties)).build()
        search = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=LogLikelihoodEvaluator(),
                                numFolds=folds, foldCol="fold").fit(histories)
        search.bestModel.write().overwrite().save(f"{model_path}/{name}")
        chosen = search.bestModel.getOrDefault("penalty")
        rows += [(name, maps[estimator.penalty], float(ll) * folds / customers, maps[estimator.penalty] == chosen)
                 for maps, ll in zip(grid, search.avgMetrics)]
    return spark.createDataFrame(rows, "model string, penalty double, held_out_ll double, chosen boolean")


def fit_models_by_market(spark: SparkSession, tables_dir: str, min_customers: int = 200,
                         purchase_penalty: float = 0.001, spend_penalty: float = 0.01) -> DataFrame:
    """Purchase and spend models per country with at least ``min_customers`` usable histories.

    All countries are fitted together: every Newton step of every country is
    one grouped aggregate, so the number of jobs does not grow with the
    number of countries.
    """
    histories = usable_histories(spark, tables_dir)
    sizes = histories.groupBy("country").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") >= min_customers)
    eligible = histories.join(sizes.select("country"), "country", "left_semi") \
        .persist(StorageLevel.MEMORY_AND_DISK)
    purchase = fit_purchase(eligible, purchase_penalty, ["country"]) if eligible.limit(1).count() else {}
    spend = fit_spend(eligible, spend_penalty, ["country"]) if purchase else {}
    eligible.unpersist()
    rows = [(key[0], m.customers, m.r, m.alpha, m.a, m.b, spend[key].p, spend[key].q, spend[key].v)
            for key, m in purchase.items()]
    return spark.createDataFrame(rows, "country string, customers bigint, r double, alpha double, a double, "
                                       "b double, p double, q double, v double")


def expected_spend(spark: SparkSession, tables_dir: str, p: float = 6.25, q: float = 3.74,
                   v: float = 15.44) -> DataFrame:
    """Conditional expected spend per purchase at given Gamma-Gamma parameters."""
    return SC.with_expected_spend(usable_histories(spark, tables_dir), (p, q, v)) \
        .select("customer_id", "expected_average_profit")


EXPECTED_SPEND_SQL = f"""
WITH u AS ({USABLE_HISTORIES_SQL})
SELECT customer_id, CASE WHEN 6.25 * frequency + 3.74 - 1 > 0
  THEN 6.25 * (15.44 + frequency * monetary) / (6.25 * frequency + 3.74 - 1) END AS expected_average_profit
FROM u"""


def expected_purchases(spark: SparkSession, tables_dir: str, r: float = 0.243, alpha: float = 4.414,
                       a: float = 0.793, b: float = 2.426) -> DataFrame:
    """Expected purchases in the next 4 and 48 weeks at given BG/NBD parameters."""
    return SC.with_expected_purchases(usable_histories(spark, tables_dir), (4.0, 48.0), (r, alpha, a, b)) \
        .select("customer_id", "expected_4w", "expected_48w")


def lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discounted expected revenue over 1, 6 and 12 months at the given parameters."""
    return SC.with_lifetime_values(usable_histories(spark, tables_dir)) \
        .select("customer_id", "clv_1m", "clv_6m", "clv_12m")


def value_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four value tiers A-D by 12-month CLV quartiles of the usable histories."""
    scored = SC.with_lifetime_values(usable_histories(spark, tables_dir), (12,), names=["clv"])
    scored = scored.select("customer_id", "clv").persist(StorageLevel.MEMORY_AND_DISK)
    return SC.value_tiers(scored).select("customer_id", "clv", "segment")


def approx_value_tier_edges(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Quartile edges of 12-month CLV from a mergeable quantile sketch (no sort of the customers)."""
    scored = SC.with_lifetime_values(usable_histories(spark, tables_dir), (12,), names=["clv"])
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = [0.25, 0.5, 0.75]
    one = scored.agg(F.percentile_approx("clv", probs, accuracy).alias("e"))
    return one.select(F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"),
                                             F.col("e").alias("edge"))).alias("z")) \
        .select(F.col("z.quantile").alias("quantile"), F.col("z.edge").alias("edge"))
