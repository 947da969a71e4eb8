"""Reference SQL (DuckDB dialect) stating what each comparison returns."""

from __future__ import annotations

from claimsflow.operators.reports_sql import with_clean

_DATED = "dated AS (SELECT c.*, r.data_year::INT AS y FROM clean c JOIN rx_releases r USING (release_id))"


def _usual(name: str, value: str) -> str:
    return (f"{name} AS (SELECT Prscrbr_NPI, y, {value} AS v FROM dated WHERE {value} IS NOT NULL "
            f"GROUP BY Prscrbr_NPI, y, {value} QUALIFY row_number() OVER (PARTITION BY Prscrbr_NPI, y ORDER BY count(*) DESC, {value}) = 1)")


def _held(name: str) -> str:
    """The value of the latest year up to y that has one."""
    return f"(SELECT max_by(v, {name}.y) FROM {name} WHERE {name}.Prscrbr_NPI = p.Prscrbr_NPI AND {name}.y <= p.y)"


PRESCRIBER_HISTORY_SQL = with_clean(
    "SELECT Prscrbr_NPI, min(y) AS valid_from, max(y) AS valid_to, a AS last_org_name, b AS first_name, c AS state, "
    "d AS specialty, max(y) = any_value(latest) AS is_current FROM runs GROUP BY Prscrbr_NPI, run, a, b, c, d",
    ", ".join([
        _DATED, _usual("la", "Prscrbr_Last_Org_Name"), _usual("fi", "Prscrbr_First_Name"),
        _usual("st", "upper(Prscrbr_State_Abrvtn)"), _usual("sp", "Prscrbr_Type"),
        "p AS (SELECT DISTINCT Prscrbr_NPI, y FROM dated)",
        f"held AS (SELECT *, {_held('la')} AS a, {_held('fi')} AS b, {_held('st')} AS c, {_held('sp')} AS d FROM p)",
        "steps AS (SELECT *, (row(a, b, c, d) IS DISTINCT FROM lag(row(a, b, c, d)) OVER w)::INT AS step, "
        "max(y) OVER (PARTITION BY Prscrbr_NPI) AS latest FROM held WINDOW w AS (PARTITION BY Prscrbr_NPI ORDER BY y))",
        "runs AS (SELECT *, sum(step) OVER (PARTITION BY Prscrbr_NPI ORDER BY y) AS run FROM steps)"]))

DASHBOARD_CUBE_SQL = with_clean(
    "SELECT grouping(Prscrbr_State_Abrvtn) = 0 AS by_state, grouping(Prscrbr_Type) = 0 AS by_type, "
    "grouping(Brnd_Name) = 0 AS by_brand, Prscrbr_State_Abrvtn, Prscrbr_Type, Brnd_Name, count(*) AS num_records, "
    "sum(Tot_Clms)::BIGINT AS total_claims, round(sum(Tot_Drug_Cst), 2)::DOUBLE AS total_cost, "
    "count(DISTINCT Prscrbr_NPI) AS n_prescribers FROM counted "
    "GROUP BY CUBE (Prscrbr_State_Abrvtn, Prscrbr_Type, Brnd_Name) HAVING count(*) > 0")

RELEASE_COMPLETENESS_SQL = """
WITH pages AS (SELECT release_id, page_offset, (SELECT g.n_objects FROM rx_release_fetches g
        WHERE g.release_id = f.release_id AND g.page_offset = f.page_offset AND g.http_status = 200
          AND g.n_objects IS NOT NULL ORDER BY g.fetched_at DESC, g.fetch_id DESC LIMIT 1) AS served
    FROM (SELECT DISTINCT release_id, page_offset FROM rx_release_fetches) f),
  landed AS (SELECT release_id, page_offset, count(*) AS landed
    FROM (SELECT DISTINCT * EXCLUDE (landed_at) FROM rx_prescriber_drug) GROUP BY ALL),
  ids AS (SELECT release_id FROM rx_releases UNION SELECT release_id FROM pages UNION SELECT release_id FROM landed),
  s AS (SELECT release_id, sum(served) AS served, count(*) FILTER (WHERE served IS NULL) AS failed, count(*) AS n,
          sum(greatest(served - coalesce(landed, 0), 0)) FILTER (WHERE served IS NOT NULL) AS missing
    FROM pages LEFT JOIN landed USING (release_id, page_offset) GROUP BY release_id),
  l AS (SELECT release_id, sum(landed) AS landed FROM landed GROUP BY release_id)
SELECT release_id, coalesce(served, 0)::BIGINT AS served_rows, coalesce(landed, 0)::BIGINT AS landed_rows,
  coalesce(missing, 0)::BIGINT AS missing_rows, coalesce(failed, 0)::BIGINT AS failed_pages,
  coalesce(n > 0 AND coalesce(missing, 0) = 0 AND failed = 0, false) AS is_complete
FROM ids LEFT JOIN s USING (release_id) LEFT JOIN l USING (release_id)"""

DRUG_GROWTH_DRIVERS_SQL = with_clean(
    "SELECT y AS data_year, g AS Gnrc_Name, count(*) FILTER (WHERE b IS NULL) AS n_new, "
    "count(*) FILTER (WHERE a IS NULL) AS n_lost, count(*) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS n_retained, "
    "coalesce(sum(a) FILTER (WHERE b IS NULL), 0)::DOUBLE AS new_cost, "
    "coalesce(sum(b) FILTER (WHERE a IS NULL), 0)::DOUBLE AS lost_cost, coalesce(sum(a - b), 0)::DOUBLE AS retained_change, "
    "(coalesce(sum(a), 0) - coalesce(sum(b), 0))::DOUBLE AS cost_change FROM pairs "
    "WHERE y IN (SELECT y FROM dated) AND y - 1 IN (SELECT y FROM dated) GROUP BY ALL",
    _DATED + ", per AS (SELECT Prscrbr_NPI AS n, Gnrc_Name AS g, y, "
    "coalesce(sum(Tot_Drug_Cst) FILTER (WHERE NOT is_suppressed), 0) AS cost FROM dated GROUP BY ALL), "
    "pairs AS (SELECT coalesce(now.y, old.y + 1) AS y, coalesce(now.g, old.g) AS g, now.cost AS a, old.cost AS b "
    "FROM per now FULL JOIN per old ON now.n = old.n AND coalesce('=' || now.g, '') = coalesce('=' || old.g, '') "
    "AND now.y = old.y + 1)")

PRESCRIBER_COST_INDEX_SQL = with_clean(
    "SELECT Prscrbr_NPI, sum(Tot_Clms)::BIGINT AS total_claims, sum(Tot_Drug_Cst)::DOUBLE AS actual_cost, "
    "sum(Tot_Clms * usual) AS expected_cost, CASE WHEN sum(Tot_Clms * usual) <> 0 "
    "THEN sum(Tot_Drug_Cst)::DOUBLE / sum(Tot_Clms * usual) END AS cost_index FROM priced GROUP BY Prscrbr_NPI",
    "priced AS (SELECT *, (sum(Tot_Drug_Cst) OVER w)::DOUBLE / (sum(Tot_Clms) OVER w)::DOUBLE AS usual FROM counted "
    "WHERE Tot_Drug_Cst IS NOT NULL AND Tot_Clms > 0 WINDOW w AS (PARTITION BY release_id, Gnrc_Name))")

DRUG_COST_CHANGE_EFFECTS_SQL = with_clean(
    "SELECT y AS data_year, Gnrc_Name, round(change, 2)::DOUBLE AS cost_change, round((volume)::DECIMAL(28,7), 2)::DOUBLE AS volume_effect, "
    "round((price)::DECIMAL(28,7), 2)::DOUBLE AS price_effect, round((change - volume - price)::DECIMAL(28,7), 2)::DOUBLE AS mix_effect FROM effects",
    ", ".join([
        _DATED,
        "b AS (SELECT Gnrc_Name, Brnd_Name, y, sum(Tot_Clms) AS n, sum(Tot_Drug_Cst) AS c FROM dated "
        "WHERE NOT is_suppressed AND Tot_Clms > 0 AND Tot_Drug_Cst IS NOT NULL GROUP BY ALL)",
        "d AS (SELECT Gnrc_Name, y, sum(n) AS n, sum(c) AS c FROM b GROUP BY ALL)",
        "p AS (SELECT now.Gnrc_Name, now.y, sum(now.n * (now.c / now.n - old.c / old.n)) AS price FROM b now JOIN b old "
        "ON now.Gnrc_Name IS NOT DISTINCT FROM old.Gnrc_Name AND now.Brnd_Name IS NOT DISTINCT FROM old.Brnd_Name "
        "AND now.y = old.y + 1 GROUP BY ALL)",
        "effects AS (SELECT now.y, now.Gnrc_Name, now.c - old.c AS change, (now.n - old.n) * (old.c / old.n) AS volume, "
        "coalesce(p.price, 0) AS price FROM d now JOIN d old ON now.Gnrc_Name IS NOT DISTINCT FROM old.Gnrc_Name "
        "AND now.y = old.y + 1 LEFT JOIN p ON p.Gnrc_Name IS NOT DISTINCT FROM now.Gnrc_Name AND p.y = now.y)"]))
