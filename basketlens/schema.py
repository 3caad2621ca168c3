"""Declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

INVOICE_LINES = T.StructType([
    T.StructField("invoice", T.StringType()),
    T.StructField("stock_code", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoice_date", T.TimestampNTZType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

# The eight fields of a line as it was sold; ``ingested_at`` only records arrival.
LINE_FIELDS = [f.name for f in INVOICE_LINES.fields if f.name != "ingested_at"]

SHEET_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

PURCHASE_HISTORIES = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("recency", T.DoubleType()),
    T.StructField("tenure", T.DoubleType()),
    T.StructField("monetary", T.DoubleType()),
    T.StructField("country", T.StringType()),
])

SEGMENT_RULES = T.StructType([
    T.StructField("rule_set", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("label", T.StringType()),
])

TABLES = {
    "invoice_lines": INVOICE_LINES,
    "sheet_rows": SHEET_ROWS,
    "purchase_histories": PURCHASE_HISTORIES,
    "segment_rules": SEGMENT_RULES,
}

RFM_COLUMNS = ["customer_id", "recency", "frequency", "monetary"]
SCORE_COLUMNS = RFM_COLUMNS + ["recency_score", "frequency_score", "monetary_score", "rfm_score"]
SEGMENT_COLUMNS = SCORE_COLUMNS + ["segment"]
SUMMARY_COLUMNS = ["customer_id", "recency", "tenure", "frequency", "monetary"]
VALUE_COLUMNS = SUMMARY_COLUMNS + ["expected_average_profit", "clv", "segment"]
