"""Profiling jobs: the table check and product counts over the raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.operators import cleaning as C
from basketlens.operators import profiling as P
from basketlens.operators.incremental import monthly_profile, update_profiles
from basketlens.operators.lifetime import lifetime_clean_lines
from basketlens.plans.sql_common import COMPLETE_LINES_SQL
from basketlens.session import scratch_path
from basketlens.sources.files import load

LINE_NUMERIC = ["quantity", "price", "customer_id"]
HISTORY_NUMERIC = ["customer_id", "frequency", "recency", "tenure", "monetary"]


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "invoice_lines")


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the raw lines and of the complete lines."""
    lines = _lines(spark, tables_dir)
    return P.table_shape(lines, "raw").unionByName(P.table_shape(C.drop_incomplete(lines), "complete"))


TABLE_SHAPE_SQL = f"""
SELECT 'raw' AS stage, count(*) AS rows, 9 AS columns FROM invoice_lines
UNION ALL SELECT 'complete', count(*), 9 FROM ({COMPLETE_LINES_SQL})"""


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and non-null count of every column of the raw lines."""
    return P.column_info(_lines(spark, tables_dir))


def _unpivot_counts_sql(extra: str) -> str:
    cols = [("invoice", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "bigint"),
            ("invoice_date", "timestamp_ntz"), ("price", "double"), ("customer_id", "bigint"),
            ("country", "string"), ("ingested_at", "timestamp_ntz")]
    parts = []
    for i, (c, t) in enumerate(cols):
        nn = f"count({c})" if c != "price" else "count(CASE WHEN NOT isnan(price) THEN price END)"
        parts.append(f"SELECT '{c}' AS column_name, {i + 1} AS position, '{t}' AS data_type, "
                     f"count(*) AS rows, {nn} AS non_null FROM invoice_lines")
    return f"SELECT {extra} FROM ({' UNION ALL '.join(parts)})"


COLUMN_INFO_SQL = _unpivot_counts_sql("column_name, CAST(position AS INT) AS position, data_type, non_null")


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count and has-null flag per column of the raw lines."""
    return P.null_profile(_lines(spark, tables_dir))


NULL_PROFILE_SQL = _unpivot_counts_sql("column_name, rows - non_null AS nulls, rows - non_null > 0 AS has_null")


def _quantiles_sql(table: str, columns: list[str], probs, names) -> str:
    parts = []
    for c in columns:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        qs = ", ".join(f"quantile_cont({v}, {p}) AS {n}" for p, n in zip(probs, names))
        parts.append(f"SELECT '{c}' AS column_name, {qs} FROM {table}")
    return " UNION ALL ".join(parts)


def quantile_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quantiles at 0, 5, 50, 95, 99 and 100 percent of quantity, price and customer id."""
    return P.quantile_profile(_lines(spark, tables_dir), LINE_NUMERIC)


QUANTILE_PROFILE_SQL = _quantiles_sql("invoice_lines", LINE_NUMERIC, P.PROFILE_PROBS, P.PROFILE_NAMES)


def describe_columns(spark: SparkSession, tables_dir: str, stage: str = "raw") -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the numeric columns.

    ``stage='cleaned'`` describes the lines that enter the lifetime model, before capping.
    """
    lines = _lines(spark, tables_dir)
    if stage == "cleaned":
        lines = lifetime_clean_lines(lines)
    elif stage != "raw":
        raise ValueError(f"unknown stage {stage!r}")
    return P.describe_columns(lines, LINE_NUMERIC)


def _describe_sql(table: str) -> str:
    parts = []
    for c in LINE_NUMERIC:
        v = f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS column_name, count({v}) AS count, avg({v}) AS mean, "
                     f"CASE WHEN count({v}) >= 2 THEN stddev_samp({v}) END AS std, min({v}) AS min, "
                     f"quantile_cont({v}, 0.25) AS p25, quantile_cont({v}, 0.5) AS p50, "
                     f"quantile_cont({v}, 0.75) AS p75, max({v}) AS max FROM {table}")
    return " UNION ALL ".join(parts)


DESCRIBE_COLUMNS_SQL = _describe_sql("invoice_lines")


def distinct_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct stock codes (compared exactly) among complete lines."""
    return C.drop_incomplete(_lines(spark, tables_dir)).agg(F.count_distinct("stock_code").alias("products"))


DISTINCT_PRODUCTS_SQL = f"SELECT count(DISTINCT stock_code) AS products FROM ({COMPLETE_LINES_SQL})"


def product_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per stock code among complete lines."""
    return P.value_counts(C.drop_incomplete(_lines(spark, tables_dir)), "stock_code")


PRODUCT_LINE_COUNTS_SQL = f"SELECT stock_code, count(*) AS lines FROM ({COMPLETE_LINES_SQL}) GROUP BY stock_code"


def top_products(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The n stock codes on the most complete lines; ties by code."""
    return P.top_values(product_line_counts(spark, tables_dir), "stock_code", "lines", n)


TOP_PRODUCTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lines DESC, stock_code) AS INT) AS rank, stock_code, lines
FROM ({PRODUCT_LINE_COUNTS_SQL}) ORDER BY lines DESC, stock_code LIMIT 5"""


def first_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first n raw lines in the stated order."""
    return P.first_rows(_lines(spark, tables_dir), P.LINE_ORDER, n)


_LINE_ORDER_SQL = ", ".join(f"{c} ASC NULLS LAST" for c in P.LINE_ORDER)
_LINE_COLS_SQL = ("invoice, stock_code, description, quantity, invoice_date, "
                  "CASE WHEN isnan(price) THEN NULL ELSE price END AS price, customer_id, country, ingested_at")

FIRST_ROWS_SQL = f"""
WITH l AS (SELECT {_LINE_COLS_SQL} FROM invoice_lines)
SELECT CAST(row_number() OVER (ORDER BY {_LINE_ORDER_SQL}) AS INT) AS row_number, * FROM l
ORDER BY {_LINE_ORDER_SQL} LIMIT 5"""


def last_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The last n raw lines of the same order, ascending, numbered by position."""
    return P.last_rows(_lines(spark, tables_dir), P.LINE_ORDER, n)


LAST_ROWS_SQL = f"""
WITH l AS (SELECT {_LINE_COLS_SQL} FROM invoice_lines),
n AS (SELECT row_number() OVER (ORDER BY {_LINE_ORDER_SQL}) AS row_number, * FROM l)
SELECT * FROM n WHERE row_number > (SELECT count(*) FROM l) - 5"""


def profile_invoice_lines(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """The table check of the raw lines: per column type, counts and numeric quantiles.

    The report also holds the table's first and last rows.  Its three parts are
    written as ``columns``, ``first_rows`` and ``last_rows`` under ``report_path``, by
    default a fresh folder under the shared checkpoint root; ``columns`` is returned.
    """
    report_path = report_path or scratch_path(spark, "line-profile")
    lines = _lines(spark, tables_dir)
    parts = {"columns": P.profile_table(lines), "first_rows": P.first_rows(lines), "last_rows": P.last_rows(lines)}
    for name, part in parts.items():
        part.coalesce(1).write.mode("overwrite").parquet(f"{report_path}/{name}")
    return spark.read.schema(parts["columns"].schema).parquet(f"{report_path}/columns")


def incremental_line_profile(spark: SparkSession, tables_dir: str, profile_table: str | None = None) -> DataFrame:
    """The table check after each month of arrivals, from stored profiles of the days.

    Only lines that arrived since the last run with this ``profile_table`` are read; the
    default is a fresh one under the shared checkpoint root.  Distinct counts and the
    inner quantiles are estimates, all else is exact.
    """
    return monthly_profile(update_profiles(_lines(spark, tables_dir), profile_table or scratch_path(spark, "day-profiles")))


def _profile_sql(table: str, columns: list[tuple[str, str]], numeric: list[str]) -> str:
    parts = []
    for i, (c, t) in enumerate(columns):
        isfloat = t == "double"
        v = f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END" if isfloat else c
        if c in numeric:
            qs = ", ".join(f"quantile_cont(CAST({v} AS DOUBLE), {p}) AS {n}"
                           for p, n in zip(P.PROFILE_PROBS, P.PROFILE_NAMES))
        else:
            qs = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in P.PROFILE_NAMES)
        parts.append(f"SELECT '{c}' AS column_name, CAST({i + 1} AS INT) AS position, '{t}' AS data_type, "
                     f"count(*) AS rows, count({v}) AS non_null, count(*) - count({v}) AS nulls, {qs} FROM {table}")
    return " UNION ALL ".join(parts)


PROFILE_INVOICE_LINES_SQL = _profile_sql(
    "invoice_lines",
    [("invoice", "string"), ("stock_code", "string"), ("description", "string"), ("quantity", "bigint"),
     ("invoice_date", "timestamp_ntz"), ("price", "double"), ("customer_id", "bigint"),
     ("country", "string"), ("ingested_at", "timestamp_ntz")], LINE_NUMERIC)


def profile_purchase_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table check applied to the lifetime models' input table."""
    return P.profile_table(load(spark, tables_dir, "purchase_histories"))


PROFILE_PURCHASE_HISTORIES_SQL = _profile_sql(
    "purchase_histories",
    [("customer_id", "bigint"), ("frequency", "bigint"), ("recency", "double"), ("tenure", "double"),
     ("monetary", "double"), ("country", "string")], HISTORY_NUMERIC)


def approx_quantile_profile(spark: SparkSession, tables_dir: str, relative_error: float = 0.001) -> DataFrame:
    """Quantiles of quantity and price within a rank error, in one pass without sorting.

    ``percentile_approx`` keeps a mergeable sketch per task; every returned
    value occurs in the column.
    """
    lines = _lines(spark, tables_dir)
    probs = [0.05, 0.5, 0.95, 0.99]
    accuracy = max(1, int(round(1.0 / relative_error)))
    one = lines.agg(*[F.percentile_approx(F.when(P.present(lines, c), F.col(c).cast("double")), probs, accuracy)
                      .alias(c) for c in ("quantity", "price")])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("q")) for c in ("quantity", "price")])
    return one.select(F.explode(rows).alias("e")).select(
        "e.column_name", *[F.col("e.q")[i].alias(n) for i, n in enumerate(["q05", "q50", "q95", "q99"])])


def approx_distinct_products(spark: SparkSession, tables_dir: str, relative_error: float = 0.02) -> DataFrame:
    """Approximate distinct stock codes and customers per country (HyperLogLog++ sketches)."""
    return _lines(spark, tables_dir).groupBy("country").agg(
        F.approx_count_distinct("stock_code", relative_error).alias("products"),
        F.approx_count_distinct("customer_id", relative_error).alias("customers"))
