"""A table profile that grows with the table: one mergeable sketch per day of arrival and column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.operators.profiling import numeric_columns, present
from basketlens.sources.sinks import table_exists

PROBS, NAMES = (0.05, 0.5, 0.95, 0.99), ("q05", "q50", "q95", "q99")
KLL_SIZE = 800     # quantiles within about 0.4 % of the rows
HLL_BITS = 13      # distinct counts within about 1.2 % (one standard deviation)


def day_profiles(lines: DataFrame, arrival: str = "ingested_at") -> DataFrame:
    """Per arrival day and column: rows, values, and sketches of the distinct values and of the quantiles.

    One pass over the lines; each task sends one row per day.  Lines without arrival
    time belong to no day.
    """
    numeric, aggs, parts = numeric_columns(lines), [F.count(F.lit(1)).alias("rows")], []
    for i, name in enumerate(lines.columns):
        value = F.when(present(lines, name), F.col(name))
        aggs += [F.count(value).alias(f"n{i}"),
                 F.hll_sketch_agg(F.when(value.isNotNull(), F.xxhash64(name)), HLL_BITS).alias(f"hll{i}")]
        if name in numeric:
            number = value.cast("double")
            aggs += [F.kll_sketch_agg_double(number, F.lit(KLL_SIZE)).alias(f"kll{i}"), F.min(number).alias(f"low{i}"),
                     F.max(number).alias(f"high{i}")]
        quantiles = ([F.col(f"kll{i}"), F.col(f"low{i}"), F.col(f"high{i}")] if name in numeric
                     else [F.lit(None).cast(kind) for kind in ("binary", "double", "double")])
        parts.append(F.struct(F.lit(name).alias("column_name"), F.col(f"n{i}").alias("n"), F.col(f"hll{i}").alias("hll"),
                              *[c.alias(a) for c, a in zip(quantiles, ("kll", "low", "high"))]))
    days = lines.where(F.col(arrival).isNotNull()).groupBy(F.to_date(arrival).alias("day")).agg(*aggs)
    return days.select("day", "rows", F.inline(F.array(*parts)))


def update_profiles(lines: DataFrame, table: str, arrival: str = "ingested_at") -> DataFrame:
    """Profile what has arrived since the last run, append it to ``table`` and return the profile of every day.

    The last stored day may not have been complete, so it is profiled again; lines of
    earlier days are not read.  The newest profile of a day replaces older ones, so
    a run repeated after a stop counts nothing twice.
    """
    spark = lines.sparkSession
    run, since = 0, None
    if table_exists(spark, table):
        run, since = spark.read.parquet(table).agg(F.max("run") + 1, F.max("day")).first()
    new = lines if since is None else lines.where(F.col(arrival) >= F.lit(since).cast("timestamp_ntz"))
    day_profiles(new, arrival).withColumn("run", F.lit(run or 0)).write.mode("append").parquet(table)
    stored = spark.read.parquet(table)
    newest = stored.groupBy("day", "column_name").agg(F.max("run").alias("run"))
    return stored.join(newest, ["day", "column_name", "run"]).drop("run")


def _merged(profiles: DataFrame, key: str) -> DataFrame:
    return profiles.groupBy(key, "column_name").agg(
        F.sum("rows").alias("rows"), F.sum("n").alias("n"), F.hll_union_agg("hll").alias("hll"),
        F.kll_merge_agg_double("kll").alias("kll"), F.min("low").alias("low"), F.max("high").alias("high"))


def monthly_profile(days: DataFrame) -> DataFrame:
    """The profile of all lines up to the end of each month, from the days' profiles alone."""
    months = _merged(days.withColumn("month", F.trunc("day", "month")), "month")
    ends = months.select(F.col("month").alias("until")).distinct()
    so_far = _merged(months.join(F.broadcast(ends), F.col("month") <= F.col("until")), "until")
    quantile = F.when(F.col("low").isNotNull(), F.kll_sketch_get_quantile_double("kll", F.array(*map(F.lit, PROBS))))
    return so_far.withColumn("_q", quantile).select(
        F.col("until").alias("month"), "column_name", "rows", (F.col("rows") - F.col("n")).alias("nulls"),
        F.hll_sketch_estimate("hll").alias("distinct_values"), F.col("low").alias("q0"),
        *[F.col("_q")[i].alias(name) for i, name in enumerate(NAMES)], F.col("high").alias("q100"))
