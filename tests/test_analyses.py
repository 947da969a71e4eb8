"""Each analysis against its reference SQL, on regular and odd tables."""

from __future__ import annotations

import pytest

from claimsflow.operators import analyses_sql as S
from claimsflow.plans import analyses as A
from tests.helpers import assert_matches_sql, duck_connect

CASES = [
    ("incremental_report_refresh", S.REPORT_TOTALS_SQL),
    ("suppressed_total_bounds", S.SUPPRESSED_TOTAL_BOUNDS_SQL),
    ("drug_name_matches", S.DRUG_NAME_MATCHES_SQL),
    ("row_fetch_lineage", S.ROW_FETCH_LINEAGE_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_analysis_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(A, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_prescriber_reach_is_close(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = {tuple(r)[:4]: r.n_prescribers for r in A.prescriber_reach(spark, data_dir).collect()}
    want = {r[:4]: r[4] for r in duck_connect(data_dir).sql(S.PRESCRIBER_REACH_SQL).fetchall()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
