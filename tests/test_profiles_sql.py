"""Profiles and checks against their reference SQL."""

from __future__ import annotations

import pytest

from claimsflow.operators import profiles_sql as S
from claimsflow.plans import profiles as P
from tests.helpers import assert_matches_sql

CASES = [
    ("source_row_count", S.SOURCE_ROW_COUNT_SQL),
    ("slice_filter", S.SLICE_FILTER_SQL),
    ("filtered_count", S.FILTERED_COUNT_SQL),
    ("candidate_slice_counts", S.CANDIDATE_SLICE_COUNTS_SQL),
    ("null_profile", S.NULL_PROFILE_SQL),
    ("suppression_flag_profile", S.SUPPRESSION_FLAG_PROFILE_SQL),
    ("subset_measure_violations", S.SUBSET_MEASURE_VIOLATIONS_SQL),
    ("state_fips_mismatch", S.STATE_FIPS_MISMATCH_SQL),
    ("text_variant_report", S.TEXT_VARIANT_REPORT_SQL),
    ("npi_name_conflicts", S.NPI_NAME_CONFLICTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profile_matches_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(getattr(P, name)(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_unparseable_report_matches_sql(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    df = P.unparseable_measure_report(spark, data_dir, quarantine_path=f"{scratch_dir}/q")
    assert_matches_sql(df, S.UNPARSEABLE_MEASURE_REPORT_SQL, data_dir)
    quarantined = spark.read.parquet(f"{scratch_dir}/q")
    assert quarantined.count() > 0 and "unparseable_columns" in quarantined.columns
