"""Reference SQL (DuckDB dialect) for what the whole jobs return.

The jobs write and read back; when nothing was lost on the way, what they
return is fully determined by the clean table, which these statements state.
"""

from claimsflow.operators.reports_sql import (CLEAN_CLAIMS_SQL, CLAIMS_BY_TYPE_SQL, COST_BY_STATE_SQL,
                                              BRAND_CLAIM_SHARE_SQL, clean_expression)
from claimsflow.schema import MEASURE_COLUMNS, SOURCE_COLUMNS, SUBSET_PAIRS

_CLEAN_COLUMNS = ", ".join(("c.release_id",) + tuple(f"c.{col}" for col in SOURCE_COLUMNS))

# The national table: every clean record with its release's data year.
NATIONAL_CLEAN_JOB_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}) SELECT {_CLEAN_COLUMNS}, r.data_year::INT AS data_year, "
    "c.is_suppressed FROM clean c LEFT JOIN rx_releases r USING (release_id)")

# The refreshed release (the latest data year) after a release refresh.
YEAR_PARTITION_REFRESH_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}) SELECT * FROM clean WHERE release_id IN "
    "(SELECT release_id FROM rx_releases WHERE data_year = (SELECT max(data_year) FROM rx_releases))")

_TOTALS = ("SELECT COUNT(*)::DOUBLE AS row_count, "
           "(SUM(Tot_Clms) FILTER (WHERE NOT is_suppressed))::DOUBLE AS total_claims, "
           "ROUND(SUM(Tot_Drug_Cst) FILTER (WHERE NOT is_suppressed), 2)::DOUBLE AS total_drug_cost "
           "FROM clean")

# Load checks: expected and actual both equal the clean table's figures.
LOAD_VALIDATE_JOB_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}), t AS ({_TOTALS}) "
    "SELECT 'row_count' AS \"check\", row_count AS expected, row_count AS actual, true AS matches FROM t "
    "UNION ALL SELECT 'total_claims', total_claims, total_claims, true FROM t "
    "UNION ALL SELECT 'total_drug_cost', total_drug_cost, total_drug_cost, true FROM t")

RECONCILE_TOTALS_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}), t AS ({_TOTALS}) "
    "SELECT 'total_claims' AS measure, total_claims AS value_before, total_claims AS value_after, "
    "true AS matches FROM t UNION ALL SELECT 'total_drug_cost', total_drug_cost, total_drug_cost, true FROM t")

RECONCILE_ROW_COUNT_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}) SELECT COUNT(*)::BIGINT AS expected, "
    "COUNT(*)::BIGINT AS actual, true AS matches FROM clean")

# Rows written per dashboard table: one per group of each report.
DASHBOARD_REFRESH_JOB_SQL = (
    f"SELECT 'cost_by_state' AS table_name, COUNT(*)::BIGINT AS n_rows FROM ({COST_BY_STATE_SQL}) "
    f"UNION ALL SELECT 'claims_by_type', COUNT(*)::BIGINT FROM ({CLAIMS_BY_TYPE_SQL}) "
    f"UNION ALL SELECT 'brand_claim_share', COUNT(*)::BIGINT FROM ({BRAND_CLAIM_SHARE_SQL})")

_NO_NUMBER = " OR ".join(f"(coalesce({c}, '') != '' AND {clean_expression(c).rsplit(' AS ', 1)[0]} IS NULL)"
                         for c in MEASURE_COLUMNS)

# Records set aside by the data checks, with the checks that they fail.
QUARANTINE_PUBLISH_JOB_SQL = (
    f"WITH landed AS (SELECT release_id, {', '.join(clean_expression(c) for c in SOURCE_COLUMNS)}, "
    f"({_NO_NUMBER}) AS no_number FROM rx_prescriber_drug), "
    "records AS (SELECT * EXCLUDE (no_number), Tot_Clms IS NULL AS is_suppressed, bool_or(no_number) AS no_number "
    "FROM landed GROUP BY ALL), "
    "checked AS (SELECT * EXCLUDE (no_number), list_filter(["
    "CASE WHEN no_number THEN 'unparseable_measure' END, "
    f"CASE WHEN {' OR '.join(f'{part} > {total}' for part, total in SUBSET_PAIRS)} THEN 'subset_exceeds_total' END, "
    "CASE WHEN EXISTS (SELECT 1 FROM rx_state_codes s WHERE s.state_abbrev = Prscrbr_State_Abrvtn "
    "AND s.state_fips != Prscrbr_State_FIPS) THEN 'state_fips_mismatch' END], lambda r: r IS NOT NULL) AS reasons FROM records) "
    "SELECT * FROM checked WHERE len(reasons) > 0")
