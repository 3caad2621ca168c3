"""Row filters and derived columns for invoice lines.

Each is a ``DataFrame -> DataFrame`` step; the filters are plain predicates,
so Catalyst fuses them and pushes them into the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CANCELLATION_MARKER = "C"
DEFAULT_COUNTRY = "United Kingdom"


def _is_floating(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def complete_row(df: DataFrame, subset: Sequence[str] | None = None) -> Column:
    """True when none of the columns is null or NaN (blank strings are values)."""
    cols = list(subset or df.columns)
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if _is_floating(types[c]):
            cond = cond & ~F.isnan(c)
        conds.append(cond)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any column (or in ``subset``)."""
    return df.filter(complete_row(df, subset))


def is_cancellation(invoice: Column, marker: str = CANCELLATION_MARKER) -> Column:
    """True when the invoice contains the marker anywhere (case-sensitive); null invoices are not."""
    return F.coalesce(invoice.contains(marker), F.lit(False))


def drop_cancellations(df: DataFrame, marker: str = CANCELLATION_MARKER, col: str = "invoice") -> DataFrame:
    """Drop lines of cancellation invoices; the cancelled purchase itself stays."""
    return df.filter(~is_cancellation(F.col(col), marker))


def filter_market(df: DataFrame, country: str = DEFAULT_COUNTRY, col: str = "country") -> DataFrame:
    """Keep lines whose country equals ``country`` exactly (case and blanks count)."""
    return df.filter(F.col(col) == F.lit(country))


def positive_quantity(df: DataFrame, col: str = "quantity") -> DataFrame:
    """Keep lines with quantity > 0; prices are not filtered."""
    return df.filter(F.col(col) > 0)


def line_total(df: DataFrame, out: str = "total_price") -> DataFrame:
    """Add quantity times price as a double."""
    return df.withColumn(out, F.col("quantity").cast("double") * F.col("price"))


def clamp(col: Column, low: Column, high: Column) -> Column:
    """Clamp to [low, high]; null stays null (``least``/``greatest`` would turn it into a fence)."""
    return F.when(col < low, low).when(col > high, high).otherwise(col)


def positive_spenders(df: DataFrame, col: str = "monetary") -> DataFrame:
    return df.filter(F.col(col) > 0)


def repeat_customers(df: DataFrame, col: str = "frequency") -> DataFrame:
    return df.filter(F.col(col) > 1)


def segment_members(df: DataFrame, segment: str, col: str = "segment") -> DataFrame:
    """Rows of one segment, compared exactly."""
    return df.filter(F.col(col) == F.lit(segment))


def audience_ids(df: DataFrame, segment: str, out: str, key: str = "customer_id") -> DataFrame:
    """The customer ids of one segment as a single column named ``out``."""
    return segment_members(df, segment).select(F.col(key).alias(out))
