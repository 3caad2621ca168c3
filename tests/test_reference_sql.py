"""Jobs of the line, profiling and lifetime modules against their DuckDB reference SQL."""

import pytest

from basketlens.plans import lifetime, lines, profiling
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck

CASES = [
    (lines.load_invoice_lines, lines.LOAD_INVOICE_LINES_SQL),
    (lines.drop_incomplete_lines, lines.DROP_INCOMPLETE_LINES_SQL),
    (lines.drop_cancelled_lines, lines.DROP_CANCELLED_LINES_SQL),
    (lines.market_lines, lines.MARKET_LINES_SQL),
    (lines.positive_quantity_lines, lines.POSITIVE_QUANTITY_LINES_SQL),
    (lines.line_totals, lines.LINE_TOTALS_SQL),
    (lines.duplicate_line_report, lines.DUPLICATE_LINE_REPORT_SQL),
    (lines.invoice_line_quality, lines.INVOICE_LINE_QUALITY_SQL),
    (lines.arrival_lateness_profile, lines.ARRIVAL_LATENESS_PROFILE_SQL),
    (lines.latest_invoice_time, lines.LATEST_INVOICE_TIME_SQL),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL),
    (profiling.column_info, profiling.COLUMN_INFO_SQL),
    (profiling.null_profile, profiling.NULL_PROFILE_SQL),
    (profiling.quantile_profile, profiling.QUANTILE_PROFILE_SQL),
    (profiling.describe_columns, profiling.DESCRIBE_COLUMNS_SQL),
    (profiling.distinct_products, profiling.DISTINCT_PRODUCTS_SQL),
    (profiling.product_line_counts, profiling.PRODUCT_LINE_COUNTS_SQL),
    (profiling.top_products, profiling.TOP_PRODUCTS_SQL),
    (profiling.first_rows, profiling.FIRST_ROWS_SQL),
    (profiling.last_rows, profiling.LAST_ROWS_SQL),
    (profiling.profile_invoice_lines, profiling.PROFILE_INVOICE_LINES_SQL),
    (profiling.profile_purchase_histories, profiling.PROFILE_PURCHASE_HISTORIES_SQL),
    (lifetime.outlier_fences, lifetime.OUTLIER_FENCES_SQL),
    (lifetime.lifetime_lines, lifetime.LIFETIME_LINES_SQL),
    (lifetime.lifetime_summary, lifetime.LIFETIME_SUMMARY_SQL),
    (lifetime.repeat_purchase_summary, lifetime.REPEAT_PURCHASE_SUMMARY_SQL),
    (lifetime.model_input_validation, lifetime.MODEL_INPUT_VALIDATION_SQL),
    (lifetime.purchase_log_likelihood, lifetime.PURCHASE_LOG_LIKELIHOOD_SQL),
    (lifetime.spend_log_likelihood, lifetime.SPEND_LOG_LIKELIHOOD_SQL),
    (lifetime.expected_spend, lifetime.EXPECTED_SPEND_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    expected = duck(tables).execute(sql).df()
    assert_same_rows(job(spark, tables), expected, rel=1e-9, abs_tol=1e-9)
