"""Incremental ingestion of uploaded worksheet rows.

New sheet-row files are picked up as they land.  Each micro-batch is parsed;
valid rows are appended to the lines table and rejected rows, with their
reason, to the quarantine table.  Both tables spread the workbooks over a fixed
number of folders, and a row already present (same workbook, sheet and row
number) is never appended again, so a replayed batch or a re-delivered row adds
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.operators import workbook as W
from basketlens.sources.sinks import table_exists
from basketlens.streaming.jobs import run_until_caught_up

ROW_KEY = ["workbook", "sheet", "row_no"]
FOLDERS = 64


def append_unseen(rows: DataFrame, table: str) -> None:
    """Append rows whose (workbook, sheet, row_no) the table does not hold yet."""
    spark = rows.sparkSession
    rows = rows.withColumn("folder", F.pmod(F.xxhash64("workbook"), F.lit(FOLDERS)).cast("int"))
    if table_exists(spark, table):
        # The semi-join lets Spark read the arriving workbooks' folders only.
        existing = (spark.read.parquet(table).select(*ROW_KEY, "folder")
                    .join(rows.select("folder").distinct(), "folder", "left_semi"))
        rows = rows.join(existing, [*ROW_KEY, "folder"], "left_anti")
    # A folder's rows are brought together, so that it gets few files; large folders are split.
    rows.hint("rebalance", F.col("folder")).write.mode("append").partitionBy("folder").parquet(table)


def _stored_rows(spark: SparkSession, table: str, like: DataFrame) -> DataFrame:
    """The table's rows with the columns of ``like``; none while nothing has been appended."""
    if not table_exists(spark, table):
        return like.limit(0)
    return spark.read.parquet(table).select(*like.columns)


def ingest_workbooks(spark: SparkSession, source: str, lines_table: str, quarantine_table: str, checkpoint: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parse arriving worksheet rows; returns the lines and the quarantined rows as read back.

    A valid row has null ``reason`` and ``cells``; a rejected one has only these.
    """
    reader = spark.readStream.schema(S.SHEET_ROWS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def process(batch: DataFrame, batch_id: int) -> None:
        parsed = W.parse_sheet_rows(batch).persist()
        append_unseen(W.valid_lines(parsed), lines_table)
        append_unseen(W.rejected_rows(parsed), quarantine_table)
        parsed.unpersist()

    run_until_caught_up(stream.writeStream.foreachBatch(process), checkpoint)
    none = W.parse_sheet_rows(spark.createDataFrame([], S.SHEET_ROWS))
    lines = _stored_rows(spark, lines_table, W.valid_lines(none))
    rejected = _stored_rows(spark, quarantine_table, W.rejected_rows(none))
    return lines.unionByName(rejected, allowMissingColumns=True).select(
        *ROW_KEY, "reason", "cells", *[c for c in W.LINE_COLUMNS if c not in ROW_KEY])
