"""Decoding .xlsx workbooks: an exact round trip of rows the test writes, then parsing them."""

import os
import zipfile
from xml.sax.saxutils import escape

from basketlens.operators import workbook as W
from basketlens.sources.workbooks import _column_index, decode_workbook, read_workbooks

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _letters(index: int) -> str:
    out = ""
    index += 1
    while index:
        index, rest = divmod(index - 1, 26)
        out = chr(ord("A") + rest) + out
    return out


def write_xlsx(path: str, sheets: dict) -> None:
    """A minimal workbook: strings go to the shared table (or inline when marked), numbers stay numeric."""
    shared: list[str] = []
    parts = {}
    for n, (name, rows) in enumerate(sheets.items(), start=1):
        xml_rows = []
        for row_no, cells in rows:
            xml_cells = []
            for col, value in enumerate(cells):
                ref = f"{_letters(col)}{row_no}"
                if value is None:
                    continue
                if isinstance(value, (int, float)):
                    xml_cells.append(f'<c r="{ref}"><v>{value!r}</v></c>')
                elif isinstance(value, tuple):
                    xml_cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(value[0])}</t></is></c>')
                else:
                    if value not in shared:
                        shared.append(value)
                    xml_cells.append(f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>')
            xml_rows.append(f'<row r="{row_no}">{"".join(xml_cells)}</row>')
        parts[f"xl/worksheets/sheet{n}.xml"] = f'<worksheet xmlns="{NS}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    book_sheets = "".join(f'<sheet name="{escape(name)}" sheetId="{n}" r:id="rId{n}"/>'
                          for n, name in enumerate(sheets, start=1))
    parts["xl/workbook.xml"] = f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets>{book_sheets}</sheets></workbook>'
    rels = "".join(f'<Relationship Id="rId{n}" Type="{REL}/worksheet" Target="worksheets/sheet{n}.xml"/>'
                   for n in range(1, len(sheets) + 1))
    parts["xl/_rels/workbook.xml.rels"] = f'<Relationships xmlns="{PKG}">{rels}</Relationships>'
    items = "".join(f"<si><t>{escape(s)}</t></si>" for s in shared)
    parts["xl/sharedStrings.xml"] = f'<sst xmlns="{NS}" count="{len(shared)}">{items}</sst>'
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in parts.items():
            archive.writestr(name, text)


HEADER = ["Invoice", "StockCode", "Description", "Quantity", "InvoiceDate", "Price", "Customer ID", "Country"]
# Made-up invoice lines: one valid with a serial date, one valid with a text date, one with a bad
# quantity, a blank row gap, a sparse row with an empty middle cell and an inline-string cell.
SHEET = [
    (1, HEADER),
    (2, ["6100001", "68325", "PAPER LANTERN", 72, 45372.7173611111, 0.82, 700001, "United Kingdom"]),
    (3, ["6100001", "93290", ("LACE BOTTLE",), 8, "2024-03-21 17:17:00", 16.99, 700001.0, "France"]),
    (5, ["6100002", "10997", "BAG", "six", "2024-03-22 09:00:00", 4.68, 700002, "Spain"]),
    (6, ["6100003", None, "NO CODE", 3]),
]


def test_column_letters():
    assert [_column_index(s) for s in ("A", "Z", "AA", "AZ", "BA", "XFD")] == [0, 25, 26, 51, 52, 16383]


def test_decode_round_trip(scratch):
    path = os.path.join(scratch, "book.xlsx")
    write_xlsx(path, {"Lines 2024-03": SHEET, "Notes": [(1, ["ignored"])]})
    with open(path, "rb") as f:
        rows = list(decode_workbook(f.read(), ["Lines 2024-03"]))
    assert [r[1] for r in rows] == [1, 2, 3, 5, 6]
    assert rows[0][2] == HEADER
    assert rows[1][2] == ["6100001", "68325", "PAPER LANTERN", "72", "45372.7173611111", "0.82", "700001",
                          "United Kingdom"]
    assert rows[2][2][2] == "LACE BOTTLE" and rows[2][2][6] == "700001.0"
    assert rows[4][2] == ["6100003", None, "NO CODE", "3"]


def test_read_workbooks_feeds_the_parser(spark, scratch):
    folder = os.path.join(scratch, "uploads", "branch_1")
    os.makedirs(folder)
    write_xlsx(os.path.join(folder, "a.xlsx"), {"Lines": SHEET})
    write_xlsx(os.path.join(folder, "b.xlsx"), {"Lines": SHEET[:2], "Other": [(1, ["x"])]})
    rows = read_workbooks(spark, os.path.join(scratch, "uploads"), sheets=["Lines"])
    got = sorted((os.path.basename(r.workbook), r.sheet, r.row_no) for r in rows.collect())
    assert got == sorted([("a.xlsx", "Lines", n) for n, _ in SHEET] + [("b.xlsx", "Lines", 1), ("b.xlsx", "Lines", 2)])
    parsed = W.parse_sheet_rows(rows)
    valid = W.valid_lines(parsed).collect()
    got = sorted((r.invoice, r.stock_code, r.quantity, str(r.invoice_date), r.price, r.customer_id) for r in valid)
    assert got == [("6100001", "68325", 72, "2024-03-21 17:13:00", 0.82, 700001),
                   ("6100001", "68325", 72, "2024-03-21 17:13:00", 0.82, 700001),
                   ("6100001", "93290", 8, "2024-03-21 17:17:00", 16.99, 700001)]
    rejects = W.rejected_rows(parsed).collect()
    assert sorted(r.row_no for r in rejects) == [5, 6]
