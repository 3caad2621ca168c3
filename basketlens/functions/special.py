"""Special functions as Spark column expressions.

Spark has no log-gamma; the likelihoods need it per row.  ``log_gamma`` uses
the recurrence to move the argument to at least 8 and then Stirling's series,
accurate to about 1e-13 for every positive argument.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_LOG_2PI = 0.5 * math.log(2.0 * math.pi)


def as_col(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.col(value)
    return F.lit(float(value))


def _stirling(w: Column) -> Column:
    inv = F.lit(1.0) / w
    inv2 = inv * inv
    series = inv * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 360) - inv2 * (
        F.lit(1.0 / 1260) - inv2 * (F.lit(1.0 / 1680) - inv2 * F.lit(1.0 / 1188)))))
    return (w - F.lit(0.5)) * F.log(w) - w + F.lit(_HALF_LOG_2PI) + series


def log_gamma(z) -> Column:
    """ln Γ(z) for z > 0 (null for null input)."""
    z = as_col(z)
    shifted = z + F.lit(8.0)
    product = z * (z + 1) * (z + 2) * (z + 3) * (z + 4) * (z + 5) * (z + 6) * (z + 7)
    return F.when(z >= 8.0, _stirling(z)).otherwise(_stirling(shifted) - F.log(product))


def log_add_exp(x: Column, y: Column) -> Column:
    """ln(e^x + e^y) without overflow."""
    hi = F.greatest(x, y)
    lo = F.least(x, y)
    return hi + F.log1p(F.exp(lo - hi))
