"""Typed reads of the line, worksheet, history and rule tables.

Every read uses a declared schema, never inference.  Before the scan the
file footer schema is compared with the declared one, so a missing or
mistyped column fails the job instead of silently reading nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens import schema as S


class SchemaMismatch(ValueError):
    """The stored table lacks a declared column or stores it with another type."""


def check_columns(actual: T.StructType, declared: T.StructType, source: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{source}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str, declared: T.StructType,
                  fmt: str = "parquet") -> DataFrame:
    """Scan a folder of files with ``declared`` as its schema.

    The file listing is split into tasks by Spark (``spark.sql.files.maxPartitionBytes``),
    so the read is parallel over files and row groups.
    """
    if fmt == "parquet":
        check_columns(spark.read.parquet(path).schema, declared, path)
    return spark.read.format(fmt).schema(declared).load(path).select(
        *[F.col(f.name) for f in declared.fields])


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN in floating columns into null, so NaN never passes a comparison."""
    out = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            out.append(F.when(F.isnan(field.name), F.lit(None).cast(field.dataType))
                       .otherwise(F.col(field.name)).alias(field.name))
        else:
            out.append(F.col(field.name))
    return df.select(*out)


def read_invoice_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Invoice lines exactly as delivered: every row kept, text untouched, NaN price as null."""
    return nan_to_null(read_declared(spark, path, S.INVOICE_LINES, fmt))


def read_sheet_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.SHEET_ROWS)


def read_purchase_histories(spark: SparkSession, path: str) -> DataFrame:
    return nan_to_null(read_declared(spark, path, S.PURCHASE_HISTORIES))


def read_segment_rules(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, S.SEGMENT_RULES)


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables from a folder holding ``<name>.parquet``."""
    readers = {
        "invoice_lines": read_invoice_lines,
        "sheet_rows": read_sheet_rows,
        "purchase_histories": read_purchase_histories,
        "segment_rules": read_segment_rules,
    }
    return readers[name](spark, table_path(tables_dir, name))
