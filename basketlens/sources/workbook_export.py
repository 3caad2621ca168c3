"""Exports as .xlsx workbooks, written by the tasks that hold the rows.

Every export goes to a folder of its own, and a commit record makes it the
current one.  So a failed run leaves neither workbooks nor a half-replaced
export, and readers see only the last complete one.  Files are written through
Arrow's file systems, which reach HDFS, S3, Google storage and mounted folders.
"""

from __future__ import annotations

import re
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote
from xml.sax.saxutils import escape, quoteattr

from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceWriter, WriterCommitMessage
from pyspark.sql.types import StructType

from basketlens.sources.sinks import commit_version, latest_version, new_version
from basketlens.sources.workbooks import read_workbooks

SHEET_ROWS = 1_048_576   # the most a worksheet holds, its header included
FORBIDDEN = re.compile(r"[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]")   # not allowed in XML
OFFICE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PACKAGE = "http://schemas.openxmlformats.org/package/2006"
SHEET = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
CONTENT = "application/vnd.openxmlformats-officedocument.spreadsheetml"
PARTS = {
    "[Content_Types].xml": f'<Types xmlns="{PACKAGE}/content-types">'
                           '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
                           f'<Override PartName="/xl/workbook.xml" ContentType="{CONTENT}.sheet.main+xml"/>'
                           f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{CONTENT}.worksheet+xml"/></Types>',
    "_rels/.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
                   f'<Relationship Id="rId1" Type="{OFFICE}/officeDocument" Target="xl/workbook.xml"/></Relationships>',
    "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{PACKAGE}/relationships">'
                                  f'<Relationship Id="rId1" Type="{OFFICE}/worksheet" Target="worksheets/sheet1.xml"/></Relationships>',
}


def _cell(value) -> str:
    """Numbers as numbers with all their digits, all else as text; null leaves the cell out but keeps its place."""
    if value is None:
        return "<c/>"
    if isinstance(value, (int, float)) and not isinstance(value, bool) and value - value == 0:
        return f"<c><v>{value!r}</v></c>"
    return f'<c t="inlineStr"><is><t xml:space="preserve">{escape(FORBIDDEN.sub("", str(value)))}</t></is></c>'


class _Workbook:
    """One workbook with one worksheet, written row by row."""

    def __init__(self, files: fs.FileSystem, path: str, sheet: str, columns: list[str]):
        self.path, self.rows = path, 0
        self.stream = files.open_output_stream(path)
        self.archive = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)
        name = re.sub(r"[][:*?/\\]", "_", FORBIDDEN.sub("", sheet))[:31] or "Sheet1"
        book = (f'<workbook xmlns="{SHEET}" xmlns:r="{OFFICE}"><sheets>'
                f'<sheet name={quoteattr(name)} sheetId="1" r:id="rId1"/></sheets></workbook>')
        for part, text in {**PARTS, "xl/workbook.xml": book}.items():
            self.archive.writestr(part, text)
        self.sheet = self.archive.open("xl/worksheets/sheet1.xml", "w")
        self.sheet.write(f'<worksheet xmlns="{SHEET}"><sheetData>'.encode())
        self.write(columns)

    def write(self, values) -> None:
        self.rows += 1
        self.sheet.write(f'<row r="{self.rows}">{"".join(map(_cell, values))}</row>'.encode())

    def close(self) -> None:
        self.sheet.write(b"</sheetData></worksheet>")
        self.sheet.close()
        self.archive.close()
        self.stream.close()


@dataclass
class _Written(WriterCommitMessage):
    paths: list[str]


class _WorkbookWriter(DataSourceWriter):
    """Starts a workbook whenever the value of the ``split_by`` column changes or the sheet is full."""

    def __init__(self, folder: str, split_by: str, sheet_rows: int, schema: StructType):
        self.folder, self.split_by, self.sheet_rows, self.columns = folder, split_by, sheet_rows, schema.names

    def write(self, iterator: Iterator[Row]) -> _Written:
        files, folder = fs.FileSystem.from_uri(self.folder)
        files.create_dir(folder)
        attempt, paths, book, current = TaskContext.get().taskAttemptId(), [], None, None
        try:
            for row in iterator:
                value = row[self.split_by]
                if book is None or value != current or book.rows == self.sheet_rows:
                    if book:
                        book.close()
                    current, name = value, quote(str(value), safe=" ")
                    paths.append(f"{folder}/{name}-{attempt}-{len(paths) + 1}.xlsx")
                    book = _Workbook(files, paths[-1], str(value), self.columns)
                book.write(row)
            if book:
                book.close()
        except BaseException:
            for path in paths:
                files.delete_file(path)
            raise
        return _Written(paths)

    def commit(self, messages: list[_Written | None]) -> None:
        """Keep what the successful attempts wrote; a lost executor may have left parts of the same workbooks."""
        kept = {path for message in messages if message for path in message.paths}
        self._delete(lambda path: path not in kept)

    def abort(self, messages: list[_Written | None]) -> None:
        self._delete(lambda path: True)

    def _delete(self, chosen) -> None:
        files, folder = fs.FileSystem.from_uri(self.folder)
        for file in files.get_file_info(fs.FileSelector(folder, allow_not_found=True)):
            if chosen(file.path):
                files.delete_file(file.path)


class WorkbookSink(DataSource):
    """The ``workbooks`` format of ``DataFrame.write``, for a folder that no other run writes to."""

    @classmethod
    def name(cls) -> str:
        return "workbooks"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("workbooks are written to a new folder; use export_workbooks to replace an export")
        return _WorkbookWriter(self.options["path"], self.options["split_by"], int(self.options["sheet_rows"]), schema)


def export_workbooks(df: DataFrame, path: str, split_by: str, order_by: str, sheet_rows: int = SHEET_ROWS) -> str:
    """Replace the export at ``path`` with workbooks of ``df``, at least one per value of ``split_by``.

    Rows are dealt out by ranges, so a value with many rows is written by many tasks
    into further workbooks.  Returns the folder that holds the new workbooks.  Earlier
    exports are no longer read, but their folders are left for the storage's own
    retention rules.
    """
    spark, version = df.sparkSession, new_version()
    spark.dataSource.register(WorkbookSink)
    folder = f"{path}/versions/{version}"
    (df.repartitionByRange(split_by, order_by).sortWithinPartitions(split_by, order_by)
     .write.format("workbooks").mode("append").option("split_by", split_by).option("sheet_rows", sheet_rows).save(folder))
    commit_version(spark, path, version)
    return folder


def read_exported_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of the current export, each cell as the type that ``schema`` gives its column."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no complete export under {path}")
    rows = read_workbooks(spark, f"{path}/versions/{version}").where("row_no > 1")
    return rows.select(*[F.get("cells", F.lit(i)).cast(f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
