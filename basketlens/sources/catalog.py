"""Source catalog: tables of a Parquet folder registered as views, and listings."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_files(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """(table name, path) for every ``<name>.parquet`` file or folder directly in ``folder``.

    The listing is done by Spark's file index (only paths are read, never
    file contents), so it works on any file system the cluster can read.
    """
    paths = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(folder).select("path").distinct().collect())
    base = folder.rstrip("/")
    found = {}
    for row in paths:
        path = row["path"]
        rest = path.split(base.split(":", 1)[-1].rstrip("/"), 1)[-1].lstrip("/")
        first = rest.split("/", 1)[0]
        match = re.fullmatch(r"(.+)\.parquet", first)
        if match:
            found[match.group(1)] = f"{base}/{first}"
    return sorted(found.items())


def register_folder(spark: SparkSession, folder: str) -> list[str]:
    """Register each table of the folder as a temporary view under its own name."""
    names = []
    for name, path in table_files(spark, folder):
        spark.read.parquet(path).createOrReplaceTempView(name)
        names.append(name)
    return names


def list_tables(spark: SparkSession) -> DataFrame:
    """Namespaces and tables visible in the session catalog, temporary views included."""
    namespaces = [r[0] for r in spark.sql("SHOW NAMESPACES").collect()]
    frames = []
    for ns in namespaces:
        frames.append(spark.sql(f"SHOW TABLES IN `{ns}`").select(
            F.lit(ns).alias("database"), F.col("tableName").alias("table_name"),
            F.col("isTemporary").alias("is_temporary")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()
