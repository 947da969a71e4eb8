"""Reference SQL (DuckDB dialect) for the profiles and data-quality checks.

Like ``reports_sql``, these restate the checks plainly over the Parquet
tables registered as views by name; the test-suite compares the Spark
operators with them.
"""

from __future__ import annotations

from claimsflow.functions.parsing import NUMBER_PATTERN
from claimsflow.operators.reports_sql import CLEAN_CLAIMS_SQL
from claimsflow.schema import MEASURE_COLUMNS, SOURCE_COLUMNS, SUBSET_PAIRS
from claimsflow.functions.text import UNICODE_WHITESPACE

# Columns of the landed raw table, in table order, with their kind.
RAW_COLUMNS = (("Prscrbr_NPI", True), ("release_id", True), ("page_offset", False),
               ("landed_at", False)) + tuple((c, True) for c in SOURCE_COLUMNS[1:])

_WS = "||".join(f"chr({ord(c)})" for c in UNICODE_WHITESPACE)

SOURCE_ROW_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS row_count FROM rx_prescriber_drug"

# The default slice of the slice runners.
SLICE_FILTER_SQL = "SELECT * FROM rx_prescriber_drug WHERE Gnrc_Name = 'Bremouglutide'"

LARGEST_SLICE_SQL = (
    "SELECT * FROM rx_prescriber_drug WHERE Gnrc_Name = (SELECT Gnrc_Name FROM rx_prescriber_drug "
    "WHERE Gnrc_Name IS NOT NULL GROUP BY Gnrc_Name ORDER BY count(*) DESC, Gnrc_Name LIMIT 1)")

FILTERED_COUNT_SQL = ("SELECT 'Gnrc_Name' AS filter_field, 'Bremouglutide' AS filter_value, "
                      "(COUNT(*) FILTER (WHERE Gnrc_Name = 'Bremouglutide'))::BIGINT AS n_rows "
                      "FROM rx_prescriber_drug")

CANDIDATE_SLICE_COUNTS_SQL = (
    "SELECT c.filter_field, c.filter_value, CASE WHEN c.filter_field IN ("
    + ", ".join(f"'{name}'" for name, _ in RAW_COLUMNS) + ") THEN COALESCE(n.n, 0) END::BIGINT AS n_rows "
    "FROM (SELECT DISTINCT filter_field, filter_value FROM rx_slice_candidates) c LEFT JOIN ("
    + " UNION ALL ".join(
        f"SELECT '{name}' AS filter_field, {name} AS filter_value, COUNT(*) AS n "
        f"FROM rx_prescriber_drug GROUP BY {name}" for name, text in RAW_COLUMNS if text)
    + ") n ON n.filter_field = c.filter_field AND n.filter_value = c.filter_value")

NULL_PROFILE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, (COUNT(*) FILTER (WHERE {name} IS NULL))::BIGINT AS n_nulls, "
    + (f"(COUNT(*) FILTER (WHERE {name} = ''))::BIGINT" if text else "0::BIGINT")
    + " AS n_blanks FROM rx_prescriber_drug" for name, text in RAW_COLUMNS
) + ") WHERE n_nulls > 0 OR n_blanks > 0"

SUPPRESSION_FLAG_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> ''))::BIGINT AS n_flagged, "
    f"(COUNT(*) FILTER (WHERE {c} = '*'))::BIGINT AS n_star, (COUNT(*) FILTER (WHERE {c} = '#'))::BIGINT AS n_hash "
    "FROM rx_prescriber_drug" for c in ("GE65_Sprsn_Flag", "GE65_Bene_Sprsn_Flag"))


def _parses(c: str) -> str:
    return f"regexp_matches({c}, '{NUMBER_PATTERN}')"


def _parsed_value(c: str) -> str:
    target = "DECIMAL(18,2)" if c in ("Tot_30day_Fills", "Tot_Drug_Cst", "GE65_Tot_30day_Fills",
                                      "GE65_Tot_Drug_Cst") else "DECIMAL(38,0)"
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '{NUMBER_PATTERN}', 1), '') AS {target})"


UNPARSEABLE_MEASURE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, (COUNT(*) FILTER (WHERE {c} IS NULL))::BIGINT AS n_null, "
    f"(COUNT(*) FILTER (WHERE {c} = ''))::BIGINT AS n_blank, "
    f"(COUNT(*) FILTER (WHERE {c} <> '' AND {_parsed_value(c)} IS NULL))::BIGINT AS n_unparseable, "
    f"(COUNT(DISTINCT {c}) FILTER (WHERE {c} <> '' AND {_parsed_value(c)} IS NULL))::BIGINT AS n_distinct_unparseable, "
    f"(COUNT(*) FILTER (WHERE {_parsed_value(c)} IS NOT NULL))::BIGINT AS n_parsed FROM rx_prescriber_drug"
    for c in MEASURE_COLUMNS)

SUBSET_MEASURE_VIOLATIONS_SQL = f"WITH clean AS ({CLEAN_CLAIMS_SQL}) " + " UNION ALL ".join(
    f"SELECT release_id, Prscrbr_NPI, Brnd_Name, '{total}' AS measure, {total}::DOUBLE AS total_value, "
    f"{part}::DOUBLE AS ge65_value FROM clean WHERE {part} > {total}" for part, total in SUBSET_PAIRS)

STATE_FIPS_MISMATCH_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}) SELECT g.Prscrbr_State_Abrvtn, g.Prscrbr_State_FIPS, "
    "s.state_fips AS expected_fips, g.num_records FROM (SELECT Prscrbr_State_Abrvtn, Prscrbr_State_FIPS, "
    "COUNT(*)::BIGINT AS num_records FROM clean GROUP BY 1, 2) g LEFT JOIN rx_state_codes s "
    "ON s.state_abbrev = g.Prscrbr_State_Abrvtn "
    "WHERE g.Prscrbr_State_FIPS IS NULL OR s.state_fips IS NULL OR g.Prscrbr_State_FIPS <> s.state_fips")

TEXT_VARIANT_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, upper(trim({c}, {_WS})) AS clean_value, "
    f"COUNT(DISTINCT {c})::BIGINT AS n_raw_variants, COUNT(*)::BIGINT AS num_records "
    f"FROM rx_prescriber_drug WHERE {c} IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT {c}) > 1"
    for c in ("Brnd_Name", "Gnrc_Name"))

NPI_NAME_CONFLICTS_SQL = (
    f"WITH clean AS ({CLEAN_CLAIMS_SQL}) SELECT Prscrbr_NPI, "
    "COUNT(DISTINCT (COALESCE(Prscrbr_Last_Org_Name, chr(0)) || chr(1) || COALESCE(Prscrbr_First_Name, chr(0))"
    " || chr(1) || (Prscrbr_Last_Org_Name IS NULL)::INT || (Prscrbr_First_Name IS NULL)::INT))::BIGINT AS n_name_variants, "
    "COUNT(*)::BIGINT AS num_records FROM clean GROUP BY 1 HAVING n_name_variants > 1")
