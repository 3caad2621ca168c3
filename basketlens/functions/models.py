"""Closed forms of the BG/NBD purchase model and the Gamma-Gamma spend model.

Notation: x = frequency, tx = recency, T = tenure (weeks), m = monetary.
BG/NBD: Fader, Hardie and Lee, "Counting Your Customers the Easy Way" (2005).
Gamma-Gamma: Fader, Hardie and Lee, "RFM and CLV: Using Iso-Value Curves" (2005).
Parameters may be Python floats or columns, so a fit can evaluate many
parameter points in one aggregate.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from basketlens.functions.special import as_col, log_add_exp, log_gamma

# Weeks per month used when a lifetime value horizon is given in months.
WEEKS_PER_MONTH = 4.345
# Relative size below which the hypergeometric series is considered summed.
SERIES_TOLERANCE = 1e-17


def purchase_log_likelihood(x, tx, T, r, alpha, a, b) -> Column:
    """Per-customer BG/NBD log-likelihood.

    The bracket ln[(α+T)^-(r+x) + a/(b+x-1) (α+tx)^-(r+x)] is evaluated with
    log-sum-exp so it stays finite for frequencies in the thousands.
    """
    x, tx, T = as_col(x), as_col(tx), as_col(T)
    r, alpha, a, b = as_col(r), as_col(alpha), as_col(a), as_col(b)
    rx = r + x
    gamma_terms = (log_gamma(rx) - log_gamma(r) + r * F.log(alpha)
                   + log_gamma(a + b) + log_gamma(b + x) - log_gamma(b) - log_gamma(a + b + x))
    alive = -rx * F.log(alpha + T)
    dropped = F.log(a) - F.log(b + x - 1) - rx * F.log(alpha + tx)
    bracket = F.when(x > 0, log_add_exp(alive, dropped)).otherwise(alive)
    return gamma_terms + bracket


def spend_log_likelihood(x, m, p, q, v) -> Column:
    """Per-customer Gamma-Gamma log-likelihood of the average spend m over x purchases."""
    x, m = as_col(x), as_col(m)
    p, q, v = as_col(p), as_col(q), as_col(v)
    px = p * x
    return (log_gamma(px + q) - log_gamma(px) - log_gamma(q) + q * F.log(v)
            + (px - 1) * F.log(m) + px * F.log(x) - (px + q) * F.log(x * m + v))


def expected_spend(x, m, p, q, v) -> Column:
    """Conditional expected spend per purchase, p (v + x m) / (p x + q - 1).

    Null where the denominator is not positive (then the population mean does not exist).
    """
    x, m = as_col(x), as_col(m)
    p, q, v = as_col(p), as_col(q), as_col(v)
    denom = p * x + q - 1
    return F.when(denom > 0, p * (v + x * m) / denom)


def _series_terms(z: np.ndarray, k: np.ndarray) -> np.ndarray:
    """Terms needed for ratio z and polynomial growth exponent k (relative size 1e-17)."""
    neg_log_z = -np.log(np.clip(z, 1e-300, 1 - 1e-16))
    base = -math.log(SERIES_TOLERANCE) / neg_log_z
    growth = np.maximum(k, 0.0) * np.log(base + 2.0) * 2.0 / neg_log_z
    return np.ceil(base + growth) + 10


@F.pandas_udf(DoubleType())
def _tail_series(A: pd.Series, B: pd.Series, c: pd.Series, z: pd.Series, k: pd.Series) -> pd.Series:
    """G = sum_{j>=1} w_j with w_1 = A z / c and w_{j+1} = w_j (A+j)(B+j) z / ((c+j)(j+1)).

    Vectorised over the Arrow batch: all rows advance one term per step, and a
    row stops adding terms once it has taken the number its z requires.
    """
    A, B, c, z, k = (s.to_numpy(dtype=float) for s in (A, B, c, z, k))
    ok = np.isfinite(A) & np.isfinite(B) & np.isfinite(c) & np.isfinite(z) & (z > 0)
    needed = np.where(ok, _series_terms(np.where(ok, z, 0.5), np.where(ok, k, 0.0)), 0)
    w = np.where(ok, A * z / np.where(ok, c, 1.0), 0.0)
    total = np.zeros_like(w)
    limit = int(needed.max()) if needed.size else 0
    for j in range(1, limit + 1):
        active = needed >= j
        total = np.where(active, total + w, total)
        w = np.where(active, w * (A + j) * (B + j) * z / ((c + j) * (j + 1)), 0.0)
    return pd.Series(np.where(ok, total, np.nan))


def dropout_log_odds(x, tx, T, r, alpha, a, b) -> Column:
    """ln of the odds that a customer with x > 0 purchases has stopped buying.

    Odds of customers with thousands of purchases leave the range of a double,
    their logarithm does not.
    """
    x, tx, T = as_col(x), as_col(tx), as_col(T)
    r, alpha, a, b = as_col(r), as_col(alpha), as_col(a), as_col(b)
    return F.log(a / (b + x - 1)) + (r + x) * (F.log(alpha + T) - F.log(alpha + tx))


def churn_probability(x, tx, T, r, alpha, a, b) -> Column:
    """Chance that a customer has stopped buying; 0 before the first purchase."""
    log_odds = dropout_log_odds(x, tx, T, r, alpha, a, b)
    return F.when(as_col(x) > 0, F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))).otherwise(F.lit(0.0))


def expected_purchases(x, tx, T, t, r, alpha, a, b, if_active: bool = False) -> Column:
    """Expected number of purchases in the next t weeks (BG/NBD conditional expectation).

    With ``if_active`` the customer is taken to be buying still, which leaves
    out the denominator D below.

    Uses Euler's transformation, E = c/(a-1) [1 - (1-z)^(a-1) 2F1(a+b-1-r, a-1; c; z)] / D,
    with z = t/(α+T+t), c = a+b+x-1 and D = 1 + 1{x>0} a/(b+x-1) ((α+T)/(α+tx))^(r+x).
    Writing 2F1 = 1 + (a-1) G removes the removable singularity at a = 1:
    E = c [(1 - (1-z)^(a-1))/(a-1) - (1-z)^(a-1) G] / D.  The series G is
    summed until its terms fall below 1e-17 relative to the ratio z, which is
    below 1 whenever α + T > 0.  Only the series runs in Python, as an
    Arrow-batched pandas UDF that advances every row of a batch at once; the
    rest of the expression stays in the JVM.
    """
    x, tx, T, t = as_col(x), as_col(tx), as_col(T), as_col(t)
    r, alpha, a, b = as_col(r), as_col(alpha), as_col(a), as_col(b)
    z = t / (alpha + T + t)
    A = a + b - 1 - r
    B = a - 1
    c = a + b + x - 1
    log_one_minus_z = F.log1p(-z)
    first = F.when(B == 0, -log_one_minus_z).otherwise(-F.expm1(B * log_one_minus_z) / B)
    series = _tail_series(A, B, c, z, a - r - x - 2)
    numerator = c * (first - F.exp(B * log_one_minus_z) * series)
    if if_active:
        return F.when(t <= 0, F.lit(0.0)).otherwise(numerator)
    ratio_term = F.when(x > 0, a / (b + x - 1) * F.exp((r + x) * (F.log(alpha + T) - F.log(alpha + tx)))) \
        .otherwise(F.lit(0.0))
    return F.when(t <= 0, F.lit(0.0)).otherwise(numerator / (F.lit(1.0) + ratio_term))


def monthly_purchases(x, tx, T, purchase_params, months: int, weeks_per_month: float = WEEKS_PER_MONTH,
                      if_active: bool = False) -> list[Column]:
    """Expected purchases within each of the next ``months`` months."""
    until = [F.lit(0.0)] + [expected_purchases(x, tx, T, i * weeks_per_month, *purchase_params, if_active=if_active)
                            for i in range(1, months + 1)]
    return [later - earlier for earlier, later in zip(until, until[1:])]


def lifetime_values(x, tx, T, m, purchase_params, spend_params, months=(1, 6, 12),
                    discount_rate: float = 0.01, weeks_per_month: float = WEEKS_PER_MONTH,
                    if_active: bool = False) -> dict[int, Column]:
    """Discounted expected revenue over each horizon in ``months``.

    clv_k = Σ_{i=1..k} S (E(w i) - E(w (i-1))) / (1+d)^i with S the expected
    spend and E the expected purchases; every horizon reads one array of
    monthly expectations, so the series are evaluated once per month.
    """
    x, tx, T, m = as_col(x), as_col(tx), as_col(T), as_col(m)
    spend = expected_spend(x, m, *spend_params)
    # One forecast per month boundary, shared by every horizon.
    monthly = monthly_purchases(x, tx, T, purchase_params, max(months), weeks_per_month, if_active)
    out = {}
    for k in months:
        total = F.lit(0.0)
        for i in range(1, k + 1):
            total = total + monthly[i - 1] / F.lit((1.0 + discount_rate) ** i)
        out[k] = F.when(spend.isNotNull(), spend * total)
    return out
