"""Uploaded .xlsx workbooks to raw worksheet rows, decoded on the executors.

``read_workbooks`` lists the workbook files with Spark's ``binaryFile``
source, which packs files into partitions of about
``spark.sql.files.maxPartitionBytes``, and decodes each file inside the task
that holds it (``mapInPandas``).  No file passes through the driver, and the
output has the ``sheet_rows`` schema, so the worksheet parser and its checks
apply unchanged.

An .xlsx file is a zip archive of XML parts.  Only what a typed worksheet
needs is read: the sheet names and their parts, the shared string table
and the cells' stored values.  Cells are returned as the text Excel stores:
numbers keep their stored digits and dates stay serial day numbers, which
the parser turns into timestamps.  Empty cells inside a row are null, and a
row ends at its last stored cell.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from basketlens import schema as S

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
DOC_RELS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _column_index(letters: str) -> int:
    """0-based column of a reference's letters: A is 0, Z is 25, AA is 26."""
    index = 0
    for ch in letters:
        index = index * 26 + (ord(ch) - ord("A") + 1)
    return index - 1


def _text(node) -> str:
    """Concatenated text runs of a string item, leaving out phonetic runs."""
    if node is None:
        return ""
    plain = node.find(f"{MAIN}t")
    if plain is not None:
        return plain.text or ""
    return "".join(t.text or "" for r in node.findall(f"{MAIN}r") for t in r.findall(f"{MAIN}t"))


def _sheet_parts(archive: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(sheet name, part path) in workbook order."""
    book = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall(f"{RELS}Relationship")}
    out = []
    for sheet in book.iter(f"{MAIN}sheet"):
        target = targets[sheet.get(f"{DOC_RELS}id")]
        part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        out.append((sheet.get("name"), part))
    return out


def _cell_value(cell, shared: list[str]) -> str | None:
    kind = cell.get("t", "n")
    if kind == "inlineStr":
        return _text(cell.find(f"{MAIN}is"))
    value = cell.find(f"{MAIN}v")
    if value is None or value.text is None:
        return None
    if kind == "s":
        return shared[int(value.text)]
    return value.text


def decode_workbook(data: bytes, sheets: Sequence[str] | None = None) -> Iterator[tuple[str, int, list]]:
    """(sheet name, 1-based row number, cell texts) for every stored row of the chosen sheets."""
    with zipfile.ZipFile(io.BytesIO(data)) as archive:
        names = set(archive.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            table = ElementTree.fromstring(archive.read("xl/sharedStrings.xml"))
            shared = [_text(item) for item in table.findall(f"{MAIN}si")]
        for name, part in _sheet_parts(archive):
            if sheets is not None and name not in sheets:
                continue
            with archive.open(part) as stream:
                for _, row in ElementTree.iterparse(stream):
                    if row.tag != f"{MAIN}row":
                        continue
                    cells: dict[int, str | None] = {}
                    for position, cell in enumerate(row.findall(f"{MAIN}c")):
                        ref = CELL_REF.match(cell.get("r") or "")
                        column = _column_index(ref.group(1)) if ref else position
                        cells[column] = _cell_value(cell, shared)
                    width = max(cells) + 1 if cells else 0
                    yield name, int(row.get("r")), [cells.get(i) for i in range(width)]
                    row.clear()


def read_workbooks(spark: SparkSession, path: str, sheets: Sequence[str] | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Worksheet rows (workbook, sheet, row_no, cells) of every workbook under ``path``.

    ``workbook`` is the file's full path as Spark lists it; ``sheets`` limits
    the sheets read.  Files are decoded where they are read, one file at a
    time, so a task holds at most one decoded file beside its raw bytes.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    chosen = list(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                rows = [(file_path, sheet, row_no, cells)
                        for sheet, row_no, cells in decode_workbook(bytes(content), chosen)]
                yield pd.DataFrame(rows, columns=["workbook", "sheet", "row_no", "cells"])

    return files.mapInPandas(decode, S.SHEET_ROWS)
