"""Table checks: shape, types, null counts, exact quantiles and descriptive statistics.

All statistics of one kind are computed in a single aggregate over the
table and then unpivoted to one row per column; exact quantiles go through
``exact_quantiles``, which shuffles only distinct values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.operators.ranking import exact_quantiles

PROFILE_PROBS = (0.0, 0.05, 0.5, 0.95, 0.99, 1.0)
PROFILE_NAMES = ("q0", "q05", "q50", "q95", "q99", "q100")
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor NaN."""
    dtype = df.schema[name].dataType
    cond = F.col(name).isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        cond = cond & ~F.isnan(name)
    return cond


def table_shape(df: DataFrame, stage: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).cast("int").alias("columns"))


def column_counts(df: DataFrame) -> DataFrame:
    """Per column: position, Spark type name, table rows, non-null and null counts (NaN as null)."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(present(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema.fields)]
    one = df.agg(*aggs)
    entries = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"))
               for i, f in enumerate(df.schema.fields)]
    return (one.select("_rows", F.explode(F.array(*entries)).alias("e"))
            .select("e.column_name", F.col("e.position").cast("int").alias("position"), "e.data_type",
                    F.col("_rows").alias("rows"), F.col("e.non_null").cast("bigint").alias("non_null"),
                    (F.col("_rows") - F.col("e.non_null")).cast("bigint").alias("nulls")))


def column_info(df: DataFrame) -> DataFrame:
    return column_counts(df).select("column_name", "position", "data_type", "non_null")


def null_profile(df: DataFrame) -> DataFrame:
    return column_counts(df).select("column_name", "nulls", (F.col("nulls") > 0).alias("has_null"))


def quantile_profile(df: DataFrame, columns: Sequence[str] | None = None,
                     probs: Sequence[float] = PROFILE_PROBS, names: Sequence[str] = PROFILE_NAMES) -> DataFrame:
    """Exact linearly interpolated quantiles of the numeric columns, one row per column."""
    return exact_quantiles(df, list(columns or numeric_columns(df)), probs, names)


def profile_table(df: DataFrame, probs: Sequence[float] = PROFILE_PROBS,
                  names: Sequence[str] = PROFILE_NAMES) -> DataFrame:
    """The table check: counts of every column plus quantiles of the numeric ones."""
    counts = column_counts(df)
    numeric = numeric_columns(df)
    if not numeric:
        return counts.select("*", *[F.lit(None).cast("double").alias(n) for n in names])
    quantiles = quantile_profile(df, numeric, probs, names)
    return counts.join(F.broadcast(quantiles), "column_name", "left").orderBy("position") \
        .select("column_name", "position", "data_type", "rows", "non_null", "nulls", *names)


def describe_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, exact quartiles and max per numeric column."""
    columns = list(columns or numeric_columns(df))
    aggs = []
    for i, c in enumerate(columns):
        v = F.when(present(df, c), F.col(c).cast("double"))
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    moments = df.agg(*aggs).select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
                 F.col(f"s{i}").alias("std"), F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(columns)])).alias("e")).select("e.*")
    quartiles = exact_quantiles(df, columns, (0.25, 0.5, 0.75), ("p25", "p50", "p75"))
    return (moments.join(F.broadcast(quartiles), "column_name", "left")
            .select("column_name", F.col("count").cast("bigint"), "mean",
                    F.when(F.col("count") >= 2, F.col("std")).alias("std"),
                    "min", "p25", "p50", "p75", "max"))


LINE_ORDER = ["invoice_date", "invoice", "stock_code", "quantity", "price", "customer_id",
              "description", "country", "ingested_at"]


def first_rows(df: DataFrame, order_by: Sequence[str] = LINE_ORDER, n: int = 5) -> DataFrame:
    """First n rows in the stated order (ascending, nulls last) with their 1-based position.

    Planned as a distributed top-k: each task keeps its n best rows.
    """
    order = [F.col(c).asc_nulls_last() for c in order_by]
    top = df.orderBy(*order).limit(n)
    return top.withColumn("row_number", F.row_number().over(Window.orderBy(*order)).cast("int")) \
        .select("row_number", *df.columns)


def last_rows(df: DataFrame, order_by: Sequence[str] = LINE_ORDER, n: int = 5) -> DataFrame:
    """Last n rows of the same order, returned ascending, numbered by position in the whole order."""
    total = df.count()
    order = [F.col(c).asc_nulls_last() for c in order_by]
    reverse = [F.col(c).desc_nulls_first() for c in order_by]
    tail = df.orderBy(*reverse).limit(n)
    numbered = tail.withColumn("_back", F.row_number().over(Window.orderBy(*reverse)))
    return (numbered.withColumn("row_number", (F.lit(total) - F.col("_back") + 1).cast("bigint"))
            .orderBy(*order).select("row_number", *df.columns))


def value_counts(df: DataFrame, col: str, out: str = "lines") -> DataFrame:
    """Rows per distinct non-null value (rows, not units)."""
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def top_values(counts: DataFrame, col: str, count_col: str, n: int) -> DataFrame:
    """The n values with the highest count, ties by value; rank 1..n."""
    order = [F.col(count_col).desc(), F.col(col).asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), col, count_col)


def duplicate_report(df: DataFrame, arrival_col: str = "ingested_at") -> DataFrame:
    """Exact copies and re-sent copies (equal but for the arrival time).

    One aggregation to distinct rows (map-side combined), then one global
    aggregate that also counts distinct lines without the arrival column.
    """
    all_cols = df.columns
    line_cols = [c for c in all_cols if c != arrival_col]
    distinct_rows = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    lines = distinct_rows.groupBy(*line_cols).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    return lines.agg(F.sum("_rows").cast("bigint").alias("total_rows"),
                     F.sum("_versions").cast("bigint").alias("distinct_rows"),
                     F.count(F.lit(1)).cast("bigint").alias("distinct_lines")) \
        .select("total_rows", "distinct_rows", "distinct_lines",
                (F.col("total_rows") - F.col("distinct_rows")).alias("exact_copies"),
                (F.col("distinct_rows") - F.col("distinct_lines")).alias("resent_copies"))
