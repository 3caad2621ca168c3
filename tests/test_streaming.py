"""Streaming jobs on invented line files that arrive one after another, with restarts."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from basketlens import schema as S
from basketlens.operators import rfm as R
from basketlens.streaming import jobs, workbooks

T0 = dt.datetime(2024, 3, 1, 10, 0)


def _line(inv, code, qty, price, cust, day_offset, arrive_hours, country="United Kingdom", desc="item"):
    # Invented invoice lines for the test.
    invoice_date = T0 + dt.timedelta(days=day_offset)
    return (inv, code, desc, qty, invoice_date, price, cust, country,
            invoice_date + dt.timedelta(hours=arrive_hours))


BATCHES = [
    [_line("1", "A", 2, 5.0, 1, 0, 1), _line("1", "A", 2, 5.0, 1, 0, 1), _line("1", "B", 1, 3.0, 1, 0, 2),
     _line("2", "A", 1, 5.0, 2, 1, 1), _line("C3", "A", -1, 5.0, 2, 1, 3)],
    [_line("1", "B", 1, 3.0, 1, 0, 30),   # re-sent copy of an earlier line
     _line("4", "A", 3, 2.0, 1, 2, 5), _line("5", "D", 1, 1.0, 3, 2, 6, country="France"),
     _line("6", "E", 1, 4.0, None, 2, 6)],
    [_line("7", "A", 1, 10.0, 2, 0, 24 * 6),   # arrives after the lateness allowance of its day
     _line("4", "A", 3, 2.0, 1, 2, 9)],
]


def _write(spark, folder, i, rows):
    spark.createDataFrame(rows, S.INVOICE_LINES).coalesce(1).write.parquet(os.path.join(folder, f"arrival={i:04d}"))


@pytest.fixture
def arrivals(spark, scratch):
    folder = os.path.join(scratch, "source")
    return folder


def _all_rows(upto):
    return [r for batch in BATCHES[:upto] for r in batch]


def test_ingest_drops_copies_and_resumes(spark, scratch, arrivals):
    table, ckpt = os.path.join(scratch, "lines"), os.path.join(scratch, "ckpt")
    for i, batch in enumerate(BATCHES[:2]):
        _write(spark, arrivals, i, batch)
    jobs.ingest_lines(spark, arrivals + "/*", table, ckpt, max_files_per_trigger=1)
    _write(spark, arrivals, 2, BATCHES[2])
    got = jobs.ingest_lines(spark, arrivals + "/*", table, ckpt, max_files_per_trigger=1).toPandas()
    rows = pd.DataFrame(_all_rows(3), columns=S.INVOICE_LINES.fieldNames())
    expected = rows.groupby(S.LINE_FIELDS, dropna=False, as_index=False)["ingested_at"].min()
    assert len(got) == len(expected)
    merged = got.merge(expected, on=S.LINE_FIELDS + ["ingested_at"], how="inner")
    assert len(merged) == len(expected)
    resent = got[(got.invoice == "1") & (got.stock_code == "B")]
    assert len(resent) == 1 and resent.iloc[0]["ingested_at"] == T0 + dt.timedelta(hours=2)


def _files_per_day(table):
    return {day: sum(f.endswith(".parquet") for f in os.listdir(os.path.join(table, day)))
            for day in os.listdir(table) if day.startswith("invoice_day=")}


def test_append_writes_one_file_per_day(spark, scratch):
    """Tasks are not merged here, as with large batches: a day's lines still end up together."""
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        for _ in range(2):   # the second time all lines are known
            rows = [_line(str(i), "A", 1, 1.0, i, i % 2, 1) for i in range(60)]
            jobs.append_new_lines(spark.createDataFrame(rows, S.INVOICE_LINES), f"{scratch}/lines")
            assert _files_per_day(f"{scratch}/lines") == {"invoice_day=2024-03-01": 1, "invoice_day=2024-03-02": 1}
    finally:
        spark.conf.set(merging, before)


def test_append_reads_only_days_of_the_batch(spark, scratch):
    table = f"{scratch}/lines"
    first, later = _line("1", "A", 1, 1.0, 1, 0, 1), _line("2", "A", 1, 1.0, 1, 1, 1)
    jobs.append_new_lines(spark.createDataFrame([first], S.INVOICE_LINES), table)
    os.mkdir(f"{table}/invoice_day=1999-01-01")
    with open(f"{table}/invoice_day=1999-01-01/part-0.parquet", "w") as f:
        f.write("made up for this test: an unreadable file of another day")
    jobs.append_new_lines(spark.createDataFrame([first, later], S.INVOICE_LINES), table)
    assert sorted(r["invoice"] for r in spark.read.parquet(f"{table}/invoice_day=2024*").collect()) == ["1", "2"]


def test_append_keeps_odd_lines_once(spark, scratch):
    """Made-up lines without a date or without any value are compared like others; an empty batch adds nothing."""
    undated = ("1", "A", None, 1, None, 2.0, None, "EIRE", T0)
    batches = [[undated, undated, (None,) * 9], [], [undated, (None,) * 9, ("2", *undated[1:])]]
    for batch in batches:
        jobs.append_new_lines(spark.createDataFrame(batch, S.INVOICE_LINES), f"{scratch}/lines")
    got = spark.read.parquet(f"{scratch}/lines").select(*S.INVOICE_LINES.fieldNames()).collect()
    assert sorted(map(tuple, got), key=str) == sorted([undated, ("2", *undated[1:]), (None,) * 9], key=str)


def test_customer_upsert_equals_batch(spark, scratch, arrivals):
    table, ckpt = os.path.join(scratch, "customers"), os.path.join(scratch, "ckpt")
    _write(spark, arrivals, 0, BATCHES[0])
    jobs.customer_rfm_upsert(spark, arrivals + "/*", table, ckpt, max_files_per_trigger=1)
    for i in (1, 2):
        _write(spark, arrivals, i, BATCHES[i])
    got = jobs.customer_rfm_upsert(spark, arrivals + "/*", table, ckpt, max_files_per_trigger=1)
    batch = spark.createDataFrame(_all_rows(3), S.INVOICE_LINES)
    clean = R.clean_for_rfm(batch)
    expected = clean.groupBy("customer_id").agg(F.max("invoice_date").alias("last_purchase"),
                                                F.count_distinct("invoice").alias("frequency"),
                                                F.sum(F.col("quantity") * F.col("price")).alias("monetary"))
    assert sorted(map(tuple, got.select("customer_id", "last_purchase", "frequency", "monetary").collect())) == \
        sorted(map(tuple, expected.collect()))


def test_lifetime_upsert_keeps_one_country(spark, scratch, arrivals):
    table, ckpt = os.path.join(scratch, "summary"), os.path.join(scratch, "ckpt")
    for i, batch in enumerate(BATCHES):
        _write(spark, arrivals, i, batch)
    got = {r["customer_id"]: r for r in
           jobs.lifetime_summary_upsert(spark, arrivals + "/*", table, ckpt, max_files_per_trigger=1).collect()}
    assert set(got) == {1, 2}
    assert got[1]["frequency"] == 2 and got[1]["total_spend"] == pytest.approx(2 * 10 + 3 + 3 + 6 + 6)
    assert got[2]["first_purchase"] == T0 and got[2]["frequency"] == 2


def test_daily_revenue_counts_late_rows(spark, scratch, arrivals):
    table, ckpt = os.path.join(scratch, "daily"), os.path.join(scratch, "ckpt")
    for i, batch in enumerate(BATCHES):
        _write(spark, arrivals, i, batch)
    got = {r["day"]: r for r in
           jobs.daily_revenue(spark, arrivals + "/*", table, ckpt, lateness_days=3, max_files_per_trigger=1).collect()}
    day0 = T0.date()
    assert got[day0]["lines"] == 4 and got[day0]["late_lines"] == 1
    assert got[day0]["revenue"] == pytest.approx(10 + 10 + 3 + 3)
    assert got[day0 + dt.timedelta(days=1)]["lines"] == 1   # the cancellation is not used
    assert got[day0 + dt.timedelta(days=2)]["revenue"] == pytest.approx(6 + 1 + 4 + 6)


def test_customer_table_is_compacted(spark, scratch):
    for batch in range(7):
        changes = spark.createDataFrame([(batch % 3, batch), (100 + batch, batch)], "customer_id long, spend long")
        jobs.append_changes(changes, batch, scratch)
        got = jobs.newest_rows(spark, scratch, "customer_id", compact_after=3).collect()
        expected = {b % 3: b for b in range(batch + 1)} | {100 + b: b for b in range(batch + 1)}
        assert {r["customer_id"]: r["spend"] for r in got} == expected and len(got) == len(expected)
    assert spark.read.parquet(f"{scratch}/snapshot/versions/*").select("batch").distinct().count() == 2


HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
GOOD = ["1", "85", "cup", "2", "2024-01-01 10:00:00", "1.5", "7", "EIRE"]


@pytest.mark.parametrize("cells,valid,rejected", [([GOOD], 1, 0), ([["1", "85"]], 0, 1), ([GOOD, ["1"]], 1, 1), ([], 0, 0)])
def test_workbook_uploads(spark, scratch, cells, valid, rejected):
    """Made-up sheets, among them some without valid or without rejected rows, in a workbook named by a number."""
    rows = [("007", "a", i, c) for i, c in enumerate([HEADER, *cells], start=1)]
    source, places = f"{scratch}/uploads", [f"{scratch}/{name}" for name in ("lines", "rejected", "ckpt")]
    for _ in range(2):   # the second delivery adds nothing
        spark.createDataFrame(rows, S.SHEET_ROWS).write.mode("append").parquet(source)
        got = workbooks.ingest_workbooks(spark, source, *places).collect()
        assert sum(r["reason"] is None for r in got) == valid and len(got) == valid + rejected
        assert all(r["workbook"] == "007" for r in got)


def test_workbook_folder_gets_one_file_per_append(spark, scratch):
    """Made-up rows: however many tasks hold them, a folder gets one file; a row without a workbook is never known."""
    table = f"{scratch}/lines"
    rows = [("a", "s", i) for i in range(40)] + [(None, "s", 1)]
    for repeat, extra in ((1, []), (2, [("a", "s", 40)]), (3, [])):
        batch = spark.createDataFrame(rows + extra, "workbook string, sheet string, row_no int").repartition(8)
        workbooks.append_unseen(batch, table)
        got = spark.read.parquet(table)
        assert got.where("workbook is null").count() == repeat
        assert got.where("workbook = 'a'").count() == (40 if repeat == 1 else 41)
    files = [sum(f.endswith(".parquet") for f in names) for folder, _, names in os.walk(table) if "folder=" in folder]
    assert sorted(files) == [2, 3]   # the third append held no new row of workbook a
