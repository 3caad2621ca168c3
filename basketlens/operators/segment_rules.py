"""Configurable segment rules: ordered regular expressions over the RFM code."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# All two-digit codes: recency score digit then frequency score digit, 1..5 each.
ALL_CODES = [f"{r}{f}" for r in range(1, 6) for f in range(1, 6)]


def _codes() -> Column:
    return F.array(*[F.lit(c) for c in ALL_CODES])


def _full_match(code: Column, pattern: Column) -> Column:
    return F.regexp_like(code, F.concat(F.lit("^(?:"), pattern, F.lit(")$")))


def resolve_codes(rules: DataFrame) -> DataFrame:
    """Label of every code under every rule set: the matching rule with the smallest priority.

    Each rule is matched against the 25 codes in its own row (no join of rules
    with codes), then the smallest priority per (rule_set, code) wins.  A code
    no rule matches keeps itself as label, with a null ``rule_index``.
    """
    matches = (rules.select("rule_set", "priority", "label",
                            F.explode(F.filter(_codes(), lambda c: _full_match(c, F.col("pattern")))).alias("code"))
               .groupBy("rule_set", "code")
               .agg(F.min("priority").alias("rule_index"),
                    F.min_by("label", "priority").alias("matched")))
    grid = rules.select("rule_set").distinct().select("rule_set", F.explode(_codes()).alias("code"))
    return (grid.join(matches, ["rule_set", "code"], "left")
            .select("rule_set", "code", F.coalesce("matched", "code").alias("label"),
                    F.col("rule_index").cast("int").alias("rule_index")))


def apply_rule_set(scores: DataFrame, rules: DataFrame, rule_set: str, code_col: str = "rfm_score",
                   out: str = "segment") -> DataFrame:
    """Label scored customers with one rule set; unknown sets leave the code as label.

    The label table has at most 25 rows, so it is broadcast.
    """
    labels = (resolve_codes(rules.filter(F.col("rule_set") == F.lit(rule_set)))
              .select(F.col("code").alias("_code"), F.col("label").alias("_label")))
    return (scores.join(F.broadcast(labels), F.col(code_col) == F.col("_code"), "left")
            .withColumn(out, F.coalesce(F.col("_label"), F.col(code_col)))
            .drop("_code", "_label"))
