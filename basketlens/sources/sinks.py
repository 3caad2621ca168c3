"""Writers: partitioned exports for campaign tools and an all-or-nothing table replace.

``replace_table`` writes each version to its own folder and only then
appends a one-row commit record; readers take the newest committed version.
A failed run leaves no commit, so readers keep seeing the previous table,
and a rerun simply commits a new complete version.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.session import scratch_path

COMMIT_SCHEMA = "version string, committed_at timestamp, rows bigint"


def export_partitioned(df: DataFrame, path: str, partition_col: str, fmt: str = "csv") -> None:
    """Overwrite ``path`` with one folder per value of ``partition_col``.

    CSV gets a header row, so each partition opens directly in a spreadsheet.
    """
    writer = df.write.mode("overwrite").partitionBy(partition_col)
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.format(fmt).save(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", True).csv(path)
    return reader.format(fmt).load(path)


def write_list(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a headed CSV list (one file per task, no index column)."""
    df.write.mode("overwrite").option("header", True).csv(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Later steps read the written rows instead of computing them again, also
    after an executor was lost.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds Parquet files."""
    from pyspark.errors import AnalysisException
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def replace_table(df: DataFrame, table_path: str) -> str:
    """Replace the table at ``table_path`` with ``df``; returns the committed version."""
    spark = df.sparkSession
    version = new_version()
    df.write.mode("errorifexists").parquet(f"{table_path}/versions/{version}")
    rows = spark.read.parquet(f"{table_path}/versions/{version}").count()
    commit_version(spark, table_path, version, rows)
    return version


def commit_version(spark: SparkSession, table_path: str, version: str, rows: int | None = None) -> None:
    """Make a completely written version the current one."""
    commit = spark.createDataFrame([(version, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows)],
                                   COMMIT_SCHEMA)
    commit.coalesce(1).write.mode("append").json(f"{table_path}/commits")


def latest_version(spark: SparkSession, table_path: str) -> str | None:
    """Newest committed version, or None when the table has never been committed."""
    from pyspark.errors import AnalysisException
    try:
        row = spark.read.schema(COMMIT_SCHEMA).json(f"{table_path}/commits").agg(F.max("version")).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def read_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed version of a table written by ``replace_table``."""
    version = latest_version(spark, table_path)
    if version is None:
        raise FileNotFoundError(f"no committed version under {table_path}")
    return spark.read.parquet(f"{table_path}/versions/{version}")
