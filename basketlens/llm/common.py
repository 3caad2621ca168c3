"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.session import scratch_path

# Runs of the ASCII white space that separates words.
SPACE = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Cuts the lineage, survives lost executors, and gives Spark the true size
    for its choice of joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, alias: str = "_row") -> Column:
    """All columns of ``docs`` in one struct, so that names an operator adds cannot clash."""
    return F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias(alias)


def space_words(text: Column) -> Column:
    """Words between runs of ASCII white space."""
    return F.array_remove(F.split(text, SPACE), "")
