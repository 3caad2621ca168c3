"""Shared SQL text for the DuckDB reference queries that test the jobs.

The views are the project's tables under their own names.
"""

# Invoice lines with a value in every column (NaN price counts as missing).
COMPLETE_LINES_SQL = """
SELECT * FROM invoice_lines
WHERE invoice IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND price IS NOT NULL AND NOT isnan(price)
  AND customer_id IS NOT NULL AND country IS NOT NULL AND ingested_at IS NOT NULL
"""

# Complete lines of invoices without a capital C.
RFM_LINES_SQL = f"SELECT * FROM ({COMPLETE_LINES_SQL}) WHERE NOT contains(invoice, 'C')"


def rfm_metrics_sql(as_of: str = "2024-12-11 00:00:00", lines: str = RFM_LINES_SQL) -> str:
    return f"""
SELECT customer_id,
  CAST(floor((epoch_us(TIMESTAMP '{as_of}') - epoch_us(max(invoice_date))) / 86400000000.0) AS BIGINT) AS recency,
  count(DISTINCT invoice) AS frequency,
  sum(CAST(quantity AS DOUBLE) * price) AS monetary
FROM ({lines}) GROUP BY customer_id"""


def bin_sql(rank: str, n: str, k: int) -> str:
    return f"CASE WHEN {n} = 1 THEN 1 ELSE greatest(1, CAST(ceil(({k} * ({rank} - 1)) / ({n} - 1)) AS INT)) END"


def rfm_scores_sql(as_of: str = "2024-12-11 00:00:00", lines: str = RFM_LINES_SQL) -> str:
    return f"""
WITH p AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY recency) AS rr,
    row_number() OVER (ORDER BY frequency, customer_id) AS fr,
    rank() OVER (ORDER BY monetary) AS mr
  FROM ({rfm_metrics_sql(as_of, lines)}) WHERE monetary > 0),
s AS (
  SELECT customer_id, recency, frequency, monetary,
    CAST(6 - {bin_sql('rr', 'n', 5)} AS INT) AS recency_score,
    CAST({bin_sql('fr', 'n', 5)} AS INT) AS frequency_score,
    CAST({bin_sql('mr', 'n', 5)} AS INT) AS monetary_score
  FROM p)
SELECT *, CAST(recency_score AS VARCHAR) || CAST(frequency_score AS VARCHAR) AS rfm_score FROM s"""


# The standard segment grid as a SQL CASE over the code column.
def segment_case_sql(code: str = "rfm_score") -> str:
    from basketlens.functions.rfm import STANDARD_SEGMENTS
    whens = " ".join(f"WHEN regexp_full_match({code}, '{p}') THEN '{n}'" for p, n in STANDARD_SEGMENTS)
    return f"CASE {whens} ELSE {code} END"


def rfm_segmentation_sql(as_of: str = "2024-12-11 00:00:00", lines: str = RFM_LINES_SQL) -> str:
    return f"SELECT *, {segment_case_sql()} AS segment FROM ({rfm_scores_sql(as_of, lines)})"
