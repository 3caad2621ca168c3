"""Worksheet rows to typed invoice lines, with a reason for every rejected row.

Rows arrive as text cells exactly as typed in branch workbooks.  Parsing is
a projection over each row (no grouping besides removing re-delivered rows),
so it scales with the number of rows and runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlens.functions.dates import ts_literal

# Header names of the eight fields after lower-casing and removing all white space.
EXPECTED_HEADER = ["invoice", "stockcode", "description", "quantity", "invoicedate", "price",
                   "customerid", "country"]
FIELD_COUNT = 8
# Plain decimal number, optionally signed, optionally with an exponent.
NUMBER = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
SERIAL_DAYS = r"^[0-9]+([.][0-9]+)?$"
SERIAL_EPOCH = "1899-12-30 00:00:00"
LAST_SERIAL_DAY = 2958466  # the day after 9999-12-31
REJECT_REASONS = ["short_row", "extra_cells", "missing_field", "bad_quantity", "bad_date", "bad_price",
                  "bad_customer"]


def _cell(i: int) -> Column:
    """1-based trimmed cell, null when missing or empty."""
    return F.get(F.col("_cells"), i - 1)


def _number(c: Column) -> Column:
    return F.when(c.rlike(NUMBER), c.try_cast("double"))


def _integral(c: Column) -> Column:
    # Through decimal, as a double keeps only 53 bits of a long id.
    v = F.when(c.rlike(NUMBER), c.try_cast("decimal(38,10)"))
    return F.when(v == F.floor(v), F.floor(v).cast("string").try_cast("bigint"))


def _timestamp(c: Column) -> Column:
    text = F.when(c.rlike(DATE_TEXT), c.try_cast("timestamp_ntz"))
    days = F.when(c.rlike(SERIAL_DAYS), c.try_cast("decimal(38,12)"))
    # Bounded before any arithmetic: longer numbers are no dates.
    seconds = F.when(days < LAST_SERIAL_DAY, F.round(days.cast("decimal(20,12)") * F.lit(86400), 0).cast("bigint"))
    return F.coalesce(text, F.when(seconds.isNotNull(), F.timestamp_add("SECOND", seconds, ts_literal(SERIAL_EPOCH))))


def parse_sheet_rows(rows: DataFrame) -> DataFrame:
    """Classify every delivered row and type the data rows.

    Adds ``kind`` ('header', 'blank', 'footer' or 'data'), ``reason`` (the
    first failed check of a data row, null when valid) and the eight typed
    fields.  A row delivered twice (same workbook, sheet and row number) is kept once.
    """
    trimmed = F.transform("cells", lambda c: F.nullif(F.trim(c), F.lit("")))
    parsed = rows.dropDuplicates(["workbook", "sheet", "row_no"]).withColumn("_cells", trimmed)
    first = _cell(1)
    kind = (F.when(F.lower(first) == F.lit("invoice"), F.lit("header"))
            .when(F.size(F.filter("_cells", lambda c: c.isNotNull())) == 0, F.lit("blank"))
            .when(first == F.lit("Total"), F.lit("footer"))
            .otherwise(F.lit("data")))
    quantity = _integral(_cell(4))
    invoice_date = _timestamp(_cell(5))
    price = _number(_cell(6))
    customer = _integral(_cell(7))
    extra = F.size(F.filter(F.slice("_cells", FIELD_COUNT + 1, 1 << 20), lambda c: c.isNotNull())) > 0
    missing = _cell(1).isNull() | _cell(2).isNull() | _cell(4).isNull() | _cell(5).isNull() | _cell(6).isNull()
    reason = (F.when(F.size("_cells") < FIELD_COUNT, F.lit("short_row"))
              .when(extra, F.lit("extra_cells"))
              .when(missing, F.lit("missing_field"))
              .when(quantity.isNull(), F.lit("bad_quantity"))
              .when(invoice_date.isNull(), F.lit("bad_date"))
              .when(price.isNull() | F.isnan(price), F.lit("bad_price"))
              .when(_cell(7).isNotNull() & customer.isNull(), F.lit("bad_customer")))
    return parsed.select(
        "workbook", "sheet", "row_no", "cells", "_cells", kind.alias("kind"),
        F.when(kind == "data", reason).alias("reason"),
        _cell(1).alias("invoice"), _cell(2).alias("stock_code"), _cell(3).alias("description"),
        quantity.alias("quantity"), invoice_date.alias("invoice_date"), price.alias("price"),
        customer.alias("customer_id"), _cell(8).alias("country"))


LINE_COLUMNS = ["workbook", "sheet", "row_no", "invoice", "stock_code", "description", "quantity",
                "invoice_date", "price", "customer_id", "country"]


def valid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter((F.col("kind") == "data") & F.col("reason").isNull()).select(*LINE_COLUMNS)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter((F.col("kind") == "data") & F.col("reason").isNotNull()) \
        .select("workbook", "sheet", "row_no", "reason", "cells")


def header_matches(cells: Column) -> Column:
    """The first eight cells name the fields in order and nothing follows them."""
    norm = F.transform(F.slice(cells, 1, FIELD_COUNT), lambda c: F.regexp_replace(F.lower(c), r"\s", ""))
    expected = F.array(*[F.lit(x) for x in EXPECTED_HEADER])
    rest = F.slice(cells, FIELD_COUNT + 1, 1 << 20)
    return (F.size(cells) >= FIELD_COUNT) & F.coalesce(norm == expected, F.lit(False)) & \
        (F.size(F.filter(rest, lambda c: c.isNotNull())) == 0)


def sheet_report(parsed: DataFrame) -> DataFrame:
    """Per (workbook, sheet): counts of each kind of row and whether the header is as expected."""
    counted = parsed.groupBy("workbook", "sheet").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("kind") == "header").alias("header_rows"),
        F.count_if(F.col("kind") == "blank").alias("blank_rows"),
        F.count_if(F.col("kind") == "footer").alias("footer_rows"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNull()).alias("valid_rows"),
        F.count_if((F.col("kind") == "data") & F.col("reason").isNotNull()).alias("rejected_rows"),
        F.min_by(F.struct(F.col("kind"), F.col("_cells")), F.col("row_no")).alias("_top"))
    return counted.select(
        "workbook", "sheet", *[F.col(c).cast("bigint").alias(c) for c in
                               ("rows", "header_rows", "blank_rows", "footer_rows", "valid_rows", "rejected_rows")],
        ((F.col("_top.kind") == "header") & header_matches(F.col("_top._cells"))).alias("header_ok"))
