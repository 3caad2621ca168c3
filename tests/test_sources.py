"""Typing of rows from databases, and the report of the table check."""

import pytest

from basketlens import schema as S
from basketlens.plans import profiling
from basketlens.sources.files import SchemaMismatch
from basketlens.sources.jdbc import typed_lines
from tests.conftest import data_dir


def test_database_types_are_cast(spark):
    """A made-up table as databases return it: INT and DECIMAL numbers, and times with a zone."""
    rows = spark.sql("""SELECT 536365 AS invoice, '85' AS stock_code, 'cup' AS description, 6 AS quantity,
        timestamp'2024-01-01 10:00:00' AS invoice_date, cast(2.55 AS decimal(10,2)) AS price, 17850 AS customer_id,
        'EIRE' AS country, timestamp'2024-01-02 00:00:00' AS ingested_at, 1 AS extra""")
    typed = typed_lines(rows, "lines")
    assert typed.schema.simpleString() == S.INVOICE_LINES.simpleString()
    line = typed.first()
    assert (line["invoice"], line["quantity"], line["price"], line["invoice_date"].hour) == ("536365", 6, 2.55, 10)
    with pytest.raises(SchemaMismatch, match="missing column price"):
        typed_lines(rows.drop("price"), "lines")


def test_table_check_reports_first_and_last_rows(spark, tmp_path):
    profile = profiling.profile_invoice_lines(spark, data_dir("sf0.001"), report_path=str(tmp_path))
    assert profile.count() == len(S.INVOICE_LINES)
    for name, job in (("first_rows", profiling.first_rows), ("last_rows", profiling.last_rows)):
        reported = spark.read.parquet(f"{tmp_path}/{name}").orderBy("row_number").collect()
        assert reported == job(spark, data_dir("sf0.001")).collect() and len(reported) == 5
