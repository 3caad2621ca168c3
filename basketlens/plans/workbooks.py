"""Jobs over raw worksheet rows uploaded by branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketlens.operators import workbook as W
from basketlens.sources.files import load


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return W.parse_sheet_rows(load(spark, tables_dir, "sheet_rows"))


def ingest_workbook_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed invoice lines from the worksheet rows that pass every check."""
    return W.valid_lines(_parsed(spark, tables_dir))


def workbook_row_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data rows that fail validation, with the first rule each breaks and its original cells."""
    return W.rejected_rows(_parsed(spark, tables_dir))


def workbook_sheet_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per worksheet: header, blank, footer, valid and rejected row counts and a header check."""
    return W.sheet_report(_parsed(spark, tables_dir))
