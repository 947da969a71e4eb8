"""Whole jobs against the reference statements of what they return."""

from __future__ import annotations

import pytest

from claimsflow.plans import job_runners as J
from claimsflow.plans import jobs_sql as S
from claimsflow.plans.reports import clean_table
from tests.helpers import assert_matches_sql

CASES = [
    ("national_clean_job", S.NATIONAL_CLEAN_JOB_SQL),
    ("year_partition_refresh", S.YEAR_PARTITION_REFRESH_SQL),
    ("load_validate_job", S.LOAD_VALIDATE_JOB_SQL),
    ("reconcile_totals", S.RECONCILE_TOTALS_SQL),
    ("reconcile_row_count", S.RECONCILE_ROW_COUNT_SQL),
    ("dashboard_refresh_job", S.DASHBOARD_REFRESH_JOB_SQL),
    ("quarantine_publish_job", S.QUARANTINE_PUBLISH_JOB_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(J, name)(spark, odd), sql, odd)


def test_every_record_is_published_or_set_aside(spark, odd):
    aside = J.quarantine_publish_job(spark, odd)
    published = spark.table("claims_published")
    both = published.unionByName(aside.drop("reasons"))
    clean = clean_table(spark, odd)
    assert published.columns == clean.columns and aside.count() > 0 and published.count() > 0
    assert both.exceptAll(clean).isEmpty() and clean.exceptAll(both).isEmpty()
