"""Reference SQL (DuckDB dialect) stating what each analysis returns."""

from __future__ import annotations

from claimsflow.operators.reports_sql import PARSED_ROWS_SQL, with_clean
from claimsflow.schema import SOURCE_COLUMNS

_TOTALS = "count(*) AS num_records, sum(Tot_Clms)::BIGINT AS total_claims, sum(Tot_Drug_Cst)::DOUBLE AS total_cost"

REPORT_TOTALS_SQL = with_clean(
    f"SELECT 'total' AS report, NULL AS group_value, {_TOTALS} FROM counted HAVING count(*) > 0 "
    + "".join(f"UNION ALL SELECT '{name}', {column}, {_TOTALS} FROM counted GROUP BY {column} "
              for name, column in (("state", "Prscrbr_State_Abrvtn"), ("type", "Prscrbr_Type"), ("brand", "Brnd_Name"))))

# Every landed row with its clean values, its text of the claim count beside them.
_LANDED = ("SELECT p.*, r.Tot_Clms AS claims_text FROM (SELECT *, row_number() OVER () AS i FROM "
           f"({PARSED_ROWS_SQL})) p POSITIONAL JOIN rx_prescriber_drug r")

SUPPRESSED_TOTAL_BOUNDS_SQL = f"""
WITH records AS (SELECT release_id, {", ".join(SOURCE_COLUMNS)},
    bool_or(claims_text IS NULL OR claims_text = '') AS blank FROM ({_LANDED}) GROUP BY ALL),
  kinds AS (SELECT *, CASE WHEN Tot_Clms IS NOT NULL THEN 'known' WHEN blank THEN 'blank' ELSE 'bad' END AS kind,
    CASE WHEN Tot_Clms IS NULL AND blank THEN 10 ELSE Tot_Clms END AS top FROM records),
  ranges AS (SELECT *, CASE WHEN GE65_Tot_Clms IS NOT NULL THEN [GE65_Tot_Clms, GE65_Tot_Clms]
      WHEN GE65_Sprsn_Flag = '*' THEN [0, least(10, top)]
      WHEN GE65_Sprsn_Flag = '#' AND top >= 11 THEN [greatest(11, top - 10), top] ELSE [0, top] END AS senior FROM kinds)
SELECT Prscrbr_State_Abrvtn, Brnd_Name, count(*) FILTER (WHERE kind = 'blank') AS n_blanked,
  count(*) FILTER (WHERE kind = 'bad') AS n_unreadable,
  coalesce(sum(CASE kind WHEN 'known' THEN Tot_Clms WHEN 'blank' THEN 1 END), 0)::BIGINT AS min_claims,
  coalesce(sum(top) FILTER (WHERE kind <> 'bad'), 0)::BIGINT AS max_claims,
  coalesce(sum(senior[1]) FILTER (WHERE kind <> 'bad'), 0)::BIGINT AS min_senior_claims,
  coalesce(sum(senior[2]) FILTER (WHERE kind <> 'bad'), 0)::BIGINT AS max_senior_claims
FROM ranges GROUP BY ALL"""

DRUG_NAME_MATCHES_SQL = with_clean(
    "SELECT a.field, CASE WHEN first THEN b.name ELSE a.name END AS name, CASE WHEN first THEN a.name ELSE b.name END "
    "AS likely_name, d::INT AS distance, least(a.n, b.n) AS n_records, greatest(a.n, b.n) AS n_likely_records "
    "FROM names a JOIN names b ON a.field = b.field AND a.name < b.name, "
    "LATERAL (SELECT levenshtein(a.name, b.name) AS d, a.n >= b.n AS first) WHERE d <= 2",
    "names AS (SELECT 'Brnd_Name' AS field, Brnd_Name AS name, count(*) AS n FROM clean WHERE Brnd_Name <> '' GROUP BY ALL "
    "UNION ALL SELECT 'Gnrc_Name', Gnrc_Name, count(*) FROM clean WHERE Gnrc_Name <> '' GROUP BY ALL)")

ROW_FETCH_LINEAGE_SQL = """
WITH good AS (SELECT * FROM rx_release_fetches WHERE http_status = 200)
SELECT r.*, (SELECT max_by(fetch_id, (fetched_at, fetch_id)) FROM good f WHERE f.release_id = r.release_id
    AND f.page_offset = r.page_offset AND f.fetched_at <= r.landed_at) AS fetch_id,
  (SELECT max(fetched_at) FROM good f WHERE f.release_id = r.release_id
    AND f.page_offset = r.page_offset AND f.fetched_at <= r.landed_at) AS fetched_at
FROM rx_prescriber_drug r"""

# Exact numbers; the sketches may be off by up to 5 %.
PRESCRIBER_REACH_SQL = with_clean(
    "SELECT a.y AS from_year, b.y AS to_year, grouping(Prscrbr_State_Abrvtn) = 1 AS all_states, "
    "Prscrbr_State_Abrvtn AS state, count(DISTINCT Prscrbr_NPI) AS n_prescribers "
    "FROM years a JOIN years b ON a.y <= b.y JOIN dated d ON d.y BETWEEN a.y AND b.y "
    "GROUP BY GROUPING SETS ((a.y, b.y), (a.y, b.y, Prscrbr_State_Abrvtn))",
    "dated AS (SELECT c.*, r.data_year::INT AS y FROM clean c JOIN rx_releases r USING (release_id)), "
    "years AS (SELECT DISTINCT y FROM dated)")
