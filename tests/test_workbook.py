"""Worksheet row parsing on hand-built rows, including malformed ones."""

import datetime as dt

import pytest

from basketlens.operators import workbook as W

HEADER = [" Invoice ", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]


def _rows(spark, cells_by_row, workbook="b1.xlsx", sheet="S"):
    data = [(workbook, sheet, i + 1, cells) for i, cells in enumerate(cells_by_row)]
    return spark.createDataFrame(data, "workbook string, sheet string, row_no int, cells array<string>")


def test_parse_classifies_and_types(spark):
    rows = [
        HEADER,
        ["100", "A1", " mug ", "6", "2024-01-02 10:00:00", "3.25", "24213", "United Kingdom"],
        ["101", "A2", None, "6.0", "45567.5", "2.5", "24213.0", "France"],
        ["102", "A3", "x", "six", "2024-01-02 10:00:00", "1", "", "France"],
        ["103", "A3", "x", "2", "31/02/2024 10:00", "1", "", "France"],
        ["104", "A3", "x", "2", "2024-01-02 10:00:00", "£2.10", "", "France"],
        ["105", "A3", "x", "2", "2024-01-02 10:00:00", "1", "12.5", "France"],
        ["106", "A3", "x", "2", "2024-01-02 10:00:00", "1"],
        ["107", "A3", "x", "2", "2024-01-02 10:00:00", "1", "", "France", "", "extra"],
        ["108", None, "x", "2", "2024-01-02 10:00:00", "1", "", "France"],
        [None, " ", ""],
        ["Total", "", "", "", "", "99", "", ""],
        ["109", "A4", "x", "1.5", "2024-01-02 10:00:00", "1", "", "France"],
        ["110", "A4", "x", "-3", "2023-02-29 10:00:00", "1", "", "France"],
    ]
    df = _rows(spark, rows)
    df = df.unionByName(df.limit(2))  # a re-delivered copy of rows 1 and 2
    parsed = W.parse_sheet_rows(df)
    valid = {r["row_no"]: r for r in W.valid_lines(parsed).collect()}
    assert sorted(valid) == [2, 3]
    assert valid[2]["description"] == "mug" and valid[2]["quantity"] == 6 and valid[2]["customer_id"] == 24213
    assert valid[2]["invoice_date"] == dt.datetime(2024, 1, 2, 10, 0)
    # serial day 45567.5 is 2024-10-02 12:00:00
    assert valid[3]["invoice_date"] == dt.datetime(2024, 10, 2, 12, 0)
    assert valid[3]["description"] is None and valid[3]["customer_id"] == 24213
    reasons = {r["row_no"]: r["reason"] for r in W.rejected_rows(parsed).collect()}
    assert reasons == {4: "bad_quantity", 5: "bad_date", 6: "bad_price", 7: "bad_customer", 8: "short_row",
                       9: "extra_cells", 10: "missing_field", 13: "bad_quantity", 14: "bad_date"}
    report = W.sheet_report(parsed).first()
    assert (report["rows"], report["header_rows"], report["blank_rows"], report["footer_rows"],
            report["valid_rows"], report["rejected_rows"]) == (14, 1, 1, 1, 2, 9)
    assert report["header_ok"] is True


def test_numbers_too_large_for_their_type(spark):
    # Made-up cells: dates without separators, and an id beyond the 53 bits of a double.
    parsed = W.parse_sheet_rows(_rows(spark, [
        HEADER,
        ["1", "A", "d", "1", "20240102100000", "1", "", "F"],
        ["2", "A", "d", "1", "20240102100000123456", "1", "", "F"],
        ["3", "A", "d", "1", "2024-01-02 10:00:00", "1", "9007199254740993", "F"],
        ["4", "A", "d", "1", "2024-01-02 10:00:00", "1", "99999999999999999999", "F"]]))
    assert [r["customer_id"] for r in W.valid_lines(parsed).collect()] == [9007199254740993]
    reasons = {r["row_no"]: r["reason"] for r in W.rejected_rows(parsed).collect()}
    assert reasons == {2: "bad_date", 3: "bad_date", 5: "bad_customer"}


def test_rejected_rows_keep_original_cells(spark):
    parsed = W.parse_sheet_rows(_rows(spark, [HEADER, [" 1 ", "A", "d", "x", "2024-01-02 10:00:00", "1", "", "F"]]))
    row = W.rejected_rows(parsed).first()
    assert row["cells"][0] == " 1 " and row["reason"] == "bad_quantity"


@pytest.mark.parametrize("header,ok", [
    (HEADER, True),
    (["invoice", "stock code", "DESCRIPTION", "quantity", "invoice date", "price", "customer id", "country", ""],
     True),
    (["invoice", "stockcode", "description", "qty", "invoicedate", "price", "customerid", "country"], False),
    (["invoice", "stockcode", "description", "quantity", "invoicedate", "price", "customerid", "country", "x"],
     False),
])
def test_header_check(spark, header, ok):
    report = W.sheet_report(W.parse_sheet_rows(_rows(spark, [header]))).first()
    assert report["header_ok"] is ok


def test_header_must_be_first_row(spark):
    rows = [["1", "A", "d", "1", "2024-01-02 10:00:00", "1", "", "F"], HEADER]
    assert W.sheet_report(W.parse_sheet_rows(_rows(spark, rows))).first()["header_ok"] is False


def test_incremental_ingestion(spark, scratch):
    import os
    from basketlens.streaming.workbooks import ingest_workbooks
    src, lines, quarantine, ckpt = (os.path.join(scratch, n) for n in ("src", "lines", "quarantine", "ckpt"))
    good = ["1", "A", "d", "2", "2024-01-02 10:00:00", "1.5", "", "F"]
    bad = ["2", "A", "d", "two", "2024-01-02 10:00:00", "1.5", "", "F"]
    _rows(spark, [HEADER, good, bad], workbook="w1.xlsx").write.parquet(os.path.join(src, "f1"))
    ingest_workbooks(spark, src + "/*", lines, quarantine, ckpt, 1)
    # A second upload re-delivers the first workbook's rows and adds a new workbook.
    _rows(spark, [HEADER, good, bad], workbook="w1.xlsx").unionByName(
        _rows(spark, [HEADER, good], workbook="w2.xlsx")).write.parquet(os.path.join(src, "f2"))
    got = ingest_workbooks(spark, src + "/*", lines, quarantine, ckpt, 1)
    assert sorted((r["workbook"], r["row_no"], r["reason"], r["invoice"]) for r in got.collect()) == [
        ("w1.xlsx", 2, None, "1"), ("w1.xlsx", 3, "bad_quantity", None), ("w2.xlsx", 2, None, "1")]
    assert spark.read.parquet(quarantine).count() == 1
