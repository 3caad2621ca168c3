import pytest

from basketlens.plans import segmentation as seg
from tests.conftest import data_dir
from tests.frames import assert_same_rows, duck

CASES = [
    (seg.rfm_metrics, seg.RFM_METRICS_SQL),
    (seg.paying_customer_metrics, seg.PAYING_CUSTOMER_METRICS_SQL),
    (seg.frequency_rank, seg.FREQUENCY_RANK_SQL),
    (seg.rfm_scores, seg.RFM_SCORES_SQL),
    (seg.rfm_segmentation, seg.RFM_SEGMENTATION_SQL),
    (seg.segment_summary, seg.SEGMENT_SUMMARY_SQL),
    (seg.segment_profile, seg.SEGMENT_PROFILE_SQL),
    (seg.segment_members_job, seg.SEGMENT_MEMBERS_SQL),
    (seg.loyal_customer_audience, seg.LOYAL_CUSTOMER_AUDIENCE_SQL),
    (seg.label_rfm_codes, seg.LABEL_RFM_CODES_SQL),
    (seg.rfm_segmentation_with_rule_set, seg.RFM_SEGMENTATION_WITH_RULE_SET_SQL),
    (seg.market_rfm_segments, seg.MARKET_RFM_SEGMENTS_SQL),
    (seg.segment_transitions, seg.SEGMENT_TRANSITIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    tables = data_dir(folder)
    expected = duck(tables).execute(sql).df()
    assert_same_rows(job(spark, tables), expected)
