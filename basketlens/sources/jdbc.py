"""Database tables through Spark's JDBC source.

Reads are split into ``num_partitions`` range queries on a numeric column, so
every executor holds one connection and pulls one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.sources.files import check_columns, nan_to_null
from basketlens import schema as S


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound: int | None = None,
               upper_bound: int | None = None, num_partitions: int = 8, fetch_size: int = 10_000) -> DataFrame:
    """Scan a whole table, in parallel when a numeric partition column and its bounds are given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table) \
        .option("fetchsize", fetch_size)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    return reader.load()


def read_invoice_lines_table(spark: SparkSession, url: str, table: str, **kwargs) -> DataFrame:
    """Invoice lines from a database table, in the declared types."""
    return typed_lines(read_table(spark, url, table, **kwargs), table)


def typed_lines(rows: DataFrame, source: str) -> DataFrame:
    """Cast the columns of ``rows`` to the declared types of invoice lines.

    Databases store ids as INT or DECIMAL and times with a zone as often as not;
    only a missing column, or a value that its type cannot hold, is an error.
    """
    typed = rows.select(*[F.col(f.name).cast(f.dataType) for f in S.INVOICE_LINES.fields if f.name in rows.columns])
    check_columns(typed.schema, S.INVOICE_LINES, source)
    return nan_to_null(typed)


def read_query(spark: SparkSession, url: str, sql: str, properties: dict[str, str] | None = None) -> DataFrame:
    """Run a query in the database and return its rows (e.g. a pushed-down preview)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", sql)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def preview(spark: SparkSession, url: str, table: str, n: int = 10,
            properties: dict[str, str] | None = None) -> DataFrame:
    """n rows of a table, limited by the database itself."""
    return read_query(spark, url, f"SELECT * FROM {table} LIMIT {int(n)}", properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batch_size: int = 10_000) -> None:
    """Replace a table with ``df``: no index column, types taken from the frame.

    Spark's JDBC writer drops and recreates the table on overwrite; callers
    that need readers to never see a missing table write to a staging name
    and swap it with the database's own rename.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table) \
        .option("batchsize", batch_size).mode("overwrite")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
