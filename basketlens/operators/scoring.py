"""Scoring customers with fitted or given model parameters: spend, purchases, CLV and tiers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.models import (WEEKS_PER_MONTH, expected_purchases, expected_spend,
                                         lifetime_values, purchase_log_likelihood, spend_log_likelihood)
from basketlens.operators.ranking import quantile_bins

# Parameters used when a query scores at given rather than fitted values.
DEFAULT_PURCHASE_PARAMS = (0.243, 4.414, 0.793, 2.426)   # r, alpha, a, b
DEFAULT_SPEND_PARAMS = (6.25, 3.74, 15.44)               # p, q, v
DISCOUNT_RATE = 0.01
TIER_LABELS = ("D", "C", "B", "A")                       # lowest to highest CLV quartile


def with_purchase_log_likelihood(df: DataFrame, params=DEFAULT_PURCHASE_PARAMS, out: str = "ll") -> DataFrame:
    return df.withColumn(out, purchase_log_likelihood("frequency", "recency", "tenure", *params))


def with_spend_log_likelihood(df: DataFrame, params=DEFAULT_SPEND_PARAMS, out: str = "ll") -> DataFrame:
    return df.withColumn(out, spend_log_likelihood("frequency", "monetary", *params))


def with_expected_spend(df: DataFrame, params=DEFAULT_SPEND_PARAMS,
                        out: str = "expected_average_profit") -> DataFrame:
    return df.withColumn(out, expected_spend("frequency", "monetary", *params))


def with_expected_purchases(df: DataFrame, weeks: Sequence[float], params=DEFAULT_PURCHASE_PARAMS,
                            names: Sequence[str] | None = None) -> DataFrame:
    names = names or [f"expected_{int(w)}w" for w in weeks]
    for w, name in zip(weeks, names):
        df = df.withColumn(name, expected_purchases("frequency", "recency", "tenure", float(w), *params))
    return df


def with_lifetime_values(df: DataFrame, months: Sequence[int] = (1, 6, 12),
                         purchase_params=DEFAULT_PURCHASE_PARAMS, spend_params=DEFAULT_SPEND_PARAMS,
                         discount_rate: float = DISCOUNT_RATE, weeks_per_month: float = WEEKS_PER_MONTH,
                         names: Sequence[str] | None = None) -> DataFrame:
    """Add discounted CLV columns for each horizon; all horizons share one array of monthly forecasts."""
    names = names or [f"clv_{m}m" for m in months]
    values = lifetime_values("frequency", "recency", "tenure", "monetary", purchase_params, spend_params,
                             months, discount_rate, weeks_per_month)
    for m, name in zip(months, names):
        df = df.withColumn(name, values[m])
    return df


def value_tiers(df: DataFrame, value_col: str = "clv", out: str = "segment", labels=TIER_LABELS,
                key_cols: Sequence[str] = ("customer_id",), on_duplicate_edges: str = "raise") -> DataFrame:
    """Quartile tiers of ``value_col`` labelled D..A (A highest); equal values share a tier."""
    binned = quantile_bins(df, value_col, len(labels), "_tier", list(key_cols), on_duplicate_edges=on_duplicate_edges)
    label_array = F.array(*[F.lit(x) for x in labels])
    return binned.withColumn(out, F.element_at(label_array, F.col("_tier"))).drop("_tier")


def top_by(df: DataFrame, score: str, n: int, key: str = "customer_id") -> DataFrame:
    """The n rows with the highest score (nulls never chosen), ties by key; rank 1..n.

    Planned as a distributed top-k: each task keeps its best n rows and only
    those meet in the final merge, so no task ever holds all customers.
    """
    order = [F.col(score).desc(), F.col(key).asc()]
    top = df.filter(F.col(score).isNotNull()).orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
