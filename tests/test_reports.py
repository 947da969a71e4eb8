"""Each report against its reference SQL, at two scales and on the odd tables."""

from __future__ import annotations

import pytest

from claimsflow.operators import reports_sql as S
from claimsflow.plans import reports as R
from tests.helpers import assert_matches_sql

CASES = [
    ("row_count", S.ROW_COUNT_SQL, False),
    ("suppressed_pct", S.SUPPRESSED_PCT_SQL, False),
    ("total_cost_and_claims", S.TOTAL_COST_AND_CLAIMS_SQL, False),
    ("top_states_by_cost", S.TOP_STATES_BY_COST_SQL, True),
    ("top_types_by_claims", S.TOP_TYPES_BY_CLAIMS_SQL, True),
    ("table_overview", S.TABLE_OVERVIEW_SQL, False),
    ("brand_breakdown", S.BRAND_BREAKDOWN_SQL, True),
    ("avg_cost_per_claim", S.AVG_COST_PER_CLAIM_SQL, False),
    ("top_records_by_claims", S.TOP_RECORDS_BY_CLAIMS_SQL, True),
    ("cost_by_state", S.COST_BY_STATE_SQL, False),
    ("claims_by_type", S.CLAIMS_BY_TYPE_SQL, False),
    ("brand_claim_share", S.BRAND_CLAIM_SHARE_SQL, False),
    ("state_type_totals", S.STATE_TYPE_TOTALS_SQL, False),
    ("yearly_brand_trend", S.YEARLY_BRAND_TREND_SQL, False),
    ("top_prescribers_by_claims", S.TOP_PRESCRIBERS_BY_CLAIMS_SQL, True),
    ("claims_concentration", S.CLAIMS_CONCENTRATION_SQL, False),
    ("suppression_by_state", S.SUPPRESSION_BY_STATE_SQL, False),
    ("senior_share_by_brand", S.SENIOR_SHARE_BY_BRAND_SQL, False),
    ("cost_per_claim_by_brand", S.COST_PER_CLAIM_BY_BRAND_SQL, False),
    ("cost_per_claim_quantiles", S.COST_PER_CLAIM_QUANTILES_SQL, False),
    ("cost_outlier_rows", S.COST_OUTLIER_ROWS_SQL, False),
    ("top_generics_by_cost", S.TOP_GENERICS_BY_COST_SQL, True),
    ("top_drugs_per_type", S.TOP_DRUGS_PER_TYPE_SQL, False),
    ("duplicate_count", S.DUPLICATE_COUNT_SQL, False),
    ("brand_share_within_generic", S.BRAND_SHARE_WITHIN_GENERIC_SQL, False),
]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name, sql, ordered):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(R, name)(spark, data_dir), sql, data_dir, ordered=ordered)
