"""Reference SQL (DuckDB dialect) stating what each report returns.

These statements are an independent, plainly written restatement of the
cleaning rules and reports, used by the test-suite to check the Spark
operators over the same Parquet tables (registered as views under their
table names). They are not used by the library itself.
"""

from __future__ import annotations

from claimsflow.functions.parsing import NUMBER_PATTERN
from claimsflow.functions.text import UNICODE_WHITESPACE
from claimsflow.schema import AMOUNT_COLUMNS, COUNT_COLUMNS, SOURCE_COLUMNS

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)
_NAMES = ("Prscrbr_Last_Org_Name", "Prscrbr_First_Name", "Brnd_Name", "Gnrc_Name")


def clean_expression(col: str) -> str:
    """A source column as cleaned, under its own name."""
    if col in COUNT_COLUMNS:
        return (f"TRY_CAST(TRY_CAST(NULLIF(regexp_extract({col}, '{NUMBER_PATTERN}', 1), '')"
                f" AS DECIMAL(38,0)) AS BIGINT) AS {col}")
    if col in AMOUNT_COLUMNS:
        return (f"TRY_CAST(NULLIF(regexp_extract({col}, '{NUMBER_PATTERN}', 1), '')"
                f" AS DECIMAL(18,2)) AS {col}")
    if col in _NAMES:
        return f"upper(trim({col}, {_WS})) AS {col}"
    return col


# Parsed and normalized raw rows, one per landed row.
PARSED_ROWS_SQL = ("SELECT Prscrbr_NPI, release_id, page_offset, landed_at, "
                   + ", ".join(clean_expression(c) for c in SOURCE_COLUMNS[1:])
                   + " FROM rx_prescriber_drug")

# The clean claims table: distinct parsed records plus the suppression flag.
CLEAN_CLAIMS_SQL = ("SELECT *, Tot_Clms IS NULL AS is_suppressed FROM (SELECT DISTINCT release_id, "
                    + ", ".join(SOURCE_COLUMNS) + f" FROM ({PARSED_ROWS_SQL}))")


def with_clean(body: str, more_ctes: str = "") -> str:
    """Prefix a statement with CTEs ``clean`` (the clean table) and ``counted``
    (its rows with a known claim count), plus any further CTEs."""
    return (f"WITH clean AS ({CLEAN_CLAIMS_SQL}), counted AS (SELECT * FROM clean WHERE NOT is_suppressed)"
            f"{', ' + more_ctes if more_ctes else ''} {body}")


def _pct(num: str, den: str) -> str:
    """Exact 100*num/den to two places, halves up, for non-negative integers."""
    return (f"CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"((20000 * CAST({num} AS HUGEINT) + ({den})) // (2 * CAST({den} AS HUGEINT))) / 100.0 END")


def _ratio(cost_sum: str, den: str) -> str:
    """Exact cost_sum/den to two places, halves away from zero."""
    cents = f"CAST(({cost_sum}) * 100 AS HUGEINT)"
    return (f"CASE WHEN ({den}) = 0 OR ({cost_sum}) IS NULL THEN NULL ELSE "
            f"sign({cents}) * sign({den}) * ((2 * abs({cents}) + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT)))) / 100.0 END")


ROW_COUNT_SQL = with_clean("SELECT COUNT(*)::BIGINT AS row_count FROM clean")

SUPPRESSED_PCT_SQL = with_clean(
    f"SELECT {_pct('COUNT(*) FILTER (WHERE is_suppressed)', 'COUNT(*)')}::DOUBLE AS pct_suppressed FROM clean")

TOTAL_COST_AND_CLAIMS_SQL = with_clean(
    "SELECT ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_drug_cost, SUM(Tot_Clms)::BIGINT AS total_claims FROM counted")

COST_BY_STATE_SQL = with_clean(
    "SELECT Prscrbr_State_Abrvtn, ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, COUNT(*)::BIGINT AS num_records "
    "FROM counted GROUP BY 1")

TOP_STATES_BY_COST_SQL = with_clean(
    "SELECT Prscrbr_State_Abrvtn, ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, COUNT(*)::BIGINT AS num_records "
    "FROM counted GROUP BY 1 ORDER BY total_cost DESC NULLS LAST, Prscrbr_State_Abrvtn ASC NULLS LAST LIMIT 5")

CLAIMS_BY_TYPE_SQL = with_clean(
    "SELECT Prscrbr_Type, SUM(Tot_Clms)::BIGINT AS total_claims, COUNT(*)::BIGINT AS num_records "
    "FROM counted GROUP BY 1")

TOP_TYPES_BY_CLAIMS_SQL = with_clean(
    "SELECT Prscrbr_Type, SUM(Tot_Clms)::BIGINT AS total_claims, COUNT(*)::BIGINT AS num_records "
    "FROM counted GROUP BY 1 ORDER BY total_claims DESC NULLS LAST, Prscrbr_Type ASC NULLS LAST LIMIT 5")

TABLE_OVERVIEW_SQL = with_clean(
    "SELECT COUNT(*)::BIGINT AS total_rows, COUNT(DISTINCT Prscrbr_NPI)::BIGINT AS unique_prescribers, "
    "COUNT(DISTINCT Prscrbr_State_Abrvtn)::BIGINT AS states_represented, "
    "(COUNT(*) FILTER (WHERE is_suppressed))::BIGINT AS suppressed_rows, "
    f"{_pct('COUNT(*) FILTER (WHERE is_suppressed)', 'COUNT(*)')}::DOUBLE AS pct_suppressed FROM clean")

BRAND_BREAKDOWN_SQL = with_clean(
    "SELECT Brnd_Name, COUNT(*)::BIGINT AS num_records, SUM(Tot_Clms)::BIGINT AS total_claims, "
    "ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost FROM counted GROUP BY 1 "
    "ORDER BY total_cost DESC NULLS LAST, Brnd_Name ASC NULLS LAST")

AVG_COST_PER_CLAIM_SQL = with_clean(
    f"SELECT {_ratio('SUM(Tot_Drug_Cst)', 'SUM(Tot_Clms)')}::DOUBLE AS avg_cost_per_claim FROM counted")

TOP_RECORDS_BY_CLAIMS_SQL = with_clean(
    "SELECT Prscrbr_NPI, Prscrbr_Last_Org_Name, Prscrbr_State_Abrvtn, Tot_Clms, Tot_Drug_Cst::DOUBLE AS Tot_Drug_Cst "
    "FROM counted ORDER BY Tot_Clms DESC NULLS LAST, Prscrbr_NPI NULLS LAST, Prscrbr_Last_Org_Name NULLS LAST, "
    "Prscrbr_State_Abrvtn NULLS LAST, counted.Tot_Drug_Cst NULLS LAST LIMIT 10")

BRAND_CLAIM_SHARE_SQL = with_clean(
    "SELECT Brnd_Name, total_claims, "
    f"{_pct('total_claims', 'SUM(total_claims) OVER ()')}::DOUBLE AS pct_claims "
    "FROM (SELECT Brnd_Name, SUM(Tot_Clms)::BIGINT AS total_claims FROM counted GROUP BY 1)")

STATE_TYPE_TOTALS_SQL = with_clean(
    "SELECT Prscrbr_State_Abrvtn, Prscrbr_Type, SUM(Tot_Clms)::BIGINT AS total_claims, "
    "ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, COUNT(*)::BIGINT AS num_records FROM counted GROUP BY 1, 2")

YEARLY_BRAND_TREND_SQL = with_clean(
    "SELECT y.data_year, y.Brnd_Name, y.total_claims, ROUND(y.cost, 2)::DOUBLE AS total_cost, "
    "ROUND(p.cost, 2)::DOUBLE AS prev_year_cost, "
    f"{_ratio('10000 * (y.cost - p.cost)', 'p.cost * 100')}::DOUBLE AS cost_change_pct "
    "FROM (SELECT r.data_year::INT AS data_year, c.Brnd_Name, SUM(c.Tot_Clms)::BIGINT AS total_claims, "
    "SUM(c.Tot_Drug_Cst) AS cost FROM counted c JOIN rx_releases r USING (release_id) GROUP BY 1, 2) y "
    "LEFT JOIN (SELECT r.data_year::INT AS data_year, c.Brnd_Name, SUM(c.Tot_Drug_Cst) AS cost "
    "FROM counted c JOIN rx_releases r USING (release_id) GROUP BY 1, 2) p "
    "ON p.data_year = y.data_year - 1 AND p.Brnd_Name IS NOT DISTINCT FROM y.Brnd_Name")

TOP_PRESCRIBERS_BY_CLAIMS_SQL = with_clean(
    "SELECT Prscrbr_NPI, SUM(Tot_Clms)::BIGINT AS total_claims, ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, "
    "COUNT(*)::BIGINT AS num_records, COUNT(DISTINCT Gnrc_Name)::BIGINT AS n_drugs FROM counted GROUP BY 1 "
    "ORDER BY total_claims DESC, Prscrbr_NPI LIMIT 10")

CLAIMS_CONCENTRATION_SQL = with_clean(
    "SELECT p.top_pct::INT AS top_pct, p.n::BIGINT AS n_prescribers, "
    f"{_pct('(SELECT SUM(c) FROM ranked WHERE rk <= p.n)', '(SELECT SUM(c) FROM ranked)')}::DOUBLE AS claims_share_pct "
    "FROM (SELECT top_pct, CAST(ceil(top_pct * (SELECT COUNT(*) FROM ranked) / 100.0) AS BIGINT) AS n "
    "FROM (VALUES (1), (5), (10), (25), (50)) t(top_pct)) p WHERE (SELECT COUNT(*) FROM ranked) > 0",
    "ranked AS (SELECT c, row_number() OVER (ORDER BY c DESC) AS rk "
    "FROM (SELECT SUM(Tot_Clms) AS c FROM counted GROUP BY Prscrbr_NPI))")

SUPPRESSION_BY_STATE_SQL = with_clean(
    "SELECT Prscrbr_State_Abrvtn, COUNT(*)::BIGINT AS num_records, "
    "(COUNT(*) FILTER (WHERE is_suppressed))::BIGINT AS suppressed_rows, "
    f"{_pct('COUNT(*) FILTER (WHERE is_suppressed)', 'COUNT(*)')}::DOUBLE AS pct_suppressed FROM clean GROUP BY 1")

SENIOR_SHARE_BY_BRAND_SQL = with_clean(
    "SELECT Brnd_Name, rows_shown, rows_blanked, claims_shown, ge65_claims, "
    f"CASE WHEN claims_shown IS NULL THEN NULL ELSE {_pct('ge65_claims', 'claims_shown')} END::DOUBLE AS ge65_share_pct "
    "FROM (SELECT Brnd_Name, (COUNT(*) FILTER (WHERE GE65_Tot_Clms IS NOT NULL))::BIGINT AS rows_shown, "
    "(COUNT(*) FILTER (WHERE GE65_Tot_Clms IS NULL))::BIGINT AS rows_blanked, "
    "SUM(Tot_Clms) FILTER (WHERE GE65_Tot_Clms IS NOT NULL)::BIGINT AS claims_shown, "
    "SUM(GE65_Tot_Clms)::BIGINT AS ge65_claims FROM counted GROUP BY 1)")

COST_PER_CLAIM_BY_BRAND_SQL = with_clean(
    "SELECT Brnd_Name, SUM(Tot_Clms)::BIGINT AS total_claims, ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, "
    f"{_ratio('SUM(Tot_Drug_Cst)', 'SUM(Tot_Clms)')}::DOUBLE AS avg_cost_per_claim FROM counted GROUP BY 1")

_RATIO_ROWS = ("SELECT *, (Tot_Drug_Cst::DOUBLE / Tot_Clms) AS r FROM counted "
               "WHERE Tot_Drug_Cst IS NOT NULL AND Tot_Clms > 0")

COST_PER_CLAIM_QUANTILES_SQL = with_clean(
    "SELECT Gnrc_Name, COUNT(*)::BIGINT AS n_rows, "
    "list_sort(list(r))[CAST(ceil(0.5 * COUNT(*)) AS BIGINT)] AS p50, "
    "list_sort(list(r))[CAST(ceil(0.9 * COUNT(*)) AS BIGINT)] AS p90 "
    f"FROM ({_RATIO_ROWS}) GROUP BY 1")

COST_OUTLIER_ROWS_SQL = with_clean(
    "SELECT x.release_id, x.Prscrbr_NPI, x.Brnd_Name, x.Gnrc_Name, x.Tot_Clms, x.Tot_Drug_Cst::DOUBLE AS Tot_Drug_Cst, "
    "x.r AS cost_per_claim, m.med AS group_median "
    f"FROM ({_RATIO_ROWS}) x JOIN (SELECT release_id, Brnd_Name, "
    "list_sort(list(r))[CAST(ceil(0.5 * COUNT(*)) AS BIGINT)] AS med "
    f"FROM ({_RATIO_ROWS}) GROUP BY 1, 2) m "
    "ON x.release_id = m.release_id AND x.Brnd_Name IS NOT DISTINCT FROM m.Brnd_Name "
    "WHERE x.r > 10 * m.med OR x.r < m.med / 10")

TOP_GENERICS_BY_COST_SQL = with_clean(
    "SELECT Gnrc_Name, ROUND(SUM(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, SUM(Tot_Clms)::BIGINT AS total_claims, "
    "COUNT(*)::BIGINT AS num_records, COUNT(DISTINCT Prscrbr_NPI)::BIGINT AS n_prescribers FROM counted GROUP BY 1 "
    "ORDER BY total_cost DESC NULLS LAST, Gnrc_Name ASC NULLS LAST LIMIT 10")

TOP_DRUGS_PER_TYPE_SQL = with_clean(
    "SELECT Prscrbr_Type, drug_rank, Gnrc_Name, total_claims FROM (SELECT Prscrbr_Type, Gnrc_Name, total_claims, "
    "(row_number() OVER (PARTITION BY Prscrbr_Type ORDER BY total_claims DESC NULLS LAST, Gnrc_Name ASC NULLS LAST))::INT AS drug_rank "
    "FROM (SELECT Prscrbr_Type, Gnrc_Name, SUM(Tot_Clms)::BIGINT AS total_claims FROM counted GROUP BY 1, 2)) "
    "WHERE drug_rank <= 3")

DUPLICATE_COUNT_SQL = (
    f"SELECT (SELECT COUNT(*) FROM rx_prescriber_drug)::BIGINT AS rows_before, "
    f"(SELECT COUNT(*) FROM ({CLEAN_CLAIMS_SQL}))::BIGINT AS rows_after, "
    f"((SELECT COUNT(*) FROM rx_prescriber_drug) - (SELECT COUNT(*) FROM ({CLEAN_CLAIMS_SQL})))::BIGINT AS duplicates_dropped")

CLEAN_CLAIMS_TABLE_SQL = CLEAN_CLAIMS_SQL

EXCLUDE_SUPPRESSED_SQL = with_clean("SELECT * FROM counted")

COERCE_NUMERIC_SQL = ("SELECT " + ", ".join(
    ["Prscrbr_NPI", "release_id", "page_offset", "landed_at"]
    + [clean_expression(c) if c not in _NAMES else c for c in SOURCE_COLUMNS[1:]]) + " FROM rx_prescriber_drug")

NORMALIZE_TEXT_SQL = ("SELECT " + ", ".join(
    ["Prscrbr_NPI", "release_id", "page_offset", "landed_at"]
    + [clean_expression(c) if c in _NAMES else c for c in SOURCE_COLUMNS[1:]]) + " FROM rx_prescriber_drug")

DROP_DUPLICATE_ROWS_SQL = ("SELECT DISTINCT release_id, " + ", ".join(SOURCE_COLUMNS)
                           + f" FROM ({PARSED_ROWS_SQL})")

FLAG_SUPPRESSED_SQL = (
    "SELECT *, TRY_CAST(TRY_CAST(NULLIF(regexp_extract(Tot_Clms, "
    f"'{NUMBER_PATTERN}', 1), '') AS DECIMAL(38,0)) AS BIGINT) IS NULL AS is_suppressed "
    "FROM rx_prescriber_drug")

BRAND_SHARE_WITHIN_GENERIC_SQL = with_clean(
    "SELECT Gnrc_Name, Brnd_Name, total_claims, ROUND(cost, 2)::DOUBLE AS total_cost, "
    f"{_pct('total_claims', 'SUM(total_claims) OVER (PARTITION BY Gnrc_Name)')}::DOUBLE AS pct_of_generic_claims "
    "FROM (SELECT Gnrc_Name, Brnd_Name, SUM(Tot_Clms)::BIGINT AS total_claims, SUM(Tot_Drug_Cst) AS cost "
    "FROM counted GROUP BY 1, 2)")

# Landed rows and suppressed rows per release and landing hour (UTC).
HOURLY_LANDINGS_SQL = (
    "SELECT release_id, date_trunc('hour', landed_at) AS window_start, COUNT(*)::BIGINT AS n_rows, "
    "(COUNT(*) FILTER (WHERE TRY_CAST(TRY_CAST(NULLIF(regexp_extract(Tot_Clms, "
    f"'{NUMBER_PATTERN}', 1), '') AS DECIMAL(38,0)) AS BIGINT) IS NULL))::BIGINT AS n_suppressed "
    "FROM rx_prescriber_drug GROUP BY 1, 2")
