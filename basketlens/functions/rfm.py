"""RFM codes, quantile bins and the standard segment grid."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard grid: (regular expression over the two-digit recency/frequency
# code, segment name), in the order they are tried.  Names are spelled as the
# business uses them, including 'at_Risk' and 'cant_loose'.
STANDARD_SEGMENTS = [
    (r"[1-2][1-2]", "hibernating"),
    (r"[1-2][3-4]", "at_Risk"),
    (r"[1-2]5", "cant_loose"),
    (r"3[1-2]", "about_to_sleep"),
    (r"33", "need_attention"),
    (r"[3-4][4-5]", "loyal_customers"),
    (r"41", "promising"),
    (r"51", "new_customers"),
    (r"[4-5][2-3]", "potential_loyalists"),
    (r"5[4-5]", "champions"),
]

SEGMENT_NAMES = sorted({name for _, name in STANDARD_SEGMENTS})


def rfm_code(recency_score, frequency_score) -> Column:
    """Recency digit followed by frequency digit; the monetary score is not part of it."""
    r = F.col(recency_score) if isinstance(recency_score, str) else recency_score
    f = F.col(frequency_score) if isinstance(frequency_score, str) else frequency_score
    return F.concat(r.cast("string"), f.cast("string"))


def whole_match(code: Column, pattern: str | Column) -> Column:
    """True when the regular expression matches the whole code."""
    if isinstance(pattern, str):
        return code.rlike(f"^(?:{pattern})$")
    return code.rlike(F.concat(F.lit("^(?:"), pattern, F.lit(")$")))


def label_segments(code, rules=STANDARD_SEGMENTS) -> Column:
    """First matching rule's name; an unmatched code passes through unchanged."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for pattern, name in rules:
        cond = whole_match(code, pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return code if expr is None else expr.otherwise(code)
