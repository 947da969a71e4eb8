"""Reference SQL (DuckDB dialect) for the page-response queries.

It states the paging rule literally: walk each extract's pages in order from
offset 0, keep going while the chosen page is a complete, full array of
objects, stop after a short page (success) or at a missing or broken page
(failure). The Spark operator reaches the same answer with grouping and
anti-joins instead of a walk; the test-suite compares the two.
"""

from claimsflow.schema import SOURCE_COLUMNS

_PAGING_CTES = """
WITH RECURSIVE
info AS (
  SELECT extract_id,
         first(filter_field ORDER BY fetched_at, fetch_id) AS filter_field,
         first(filter_value ORDER BY fetched_at, fetch_id) AS filter_value,
         first(page_size ORDER BY fetched_at, fetch_id)::BIGINT AS s,
         COUNT(*)::BIGINT AS n_fetches,
         (COUNT(*) FILTER (WHERE http_status <> 200))::BIGINT AS n_error_fetches
  FROM rx_api_pages GROUP BY extract_id),
answered AS (
  SELECT extract_id, page_offset, COUNT(*) AS n_ok,
         last(body ORDER BY fetched_at, fetch_id) AS body,
         last(release_id ORDER BY fetched_at, fetch_id) AS release_id
  FROM rx_api_pages WHERE http_status = 200 GROUP BY extract_id, page_offset),
good AS (
  SELECT a.extract_id, a.page_offset // i.s AS k, json_array_length(a.body) AS n, i.s,
         a.body, a.release_id
  FROM answered a JOIN info i USING (extract_id)
  WHERE a.page_offset % i.s = 0
    AND CASE WHEN a.body IS NULL OR NOT json_valid(a.body) THEN false
             WHEN json_type(a.body) <> 'ARRAY' THEN false
             ELSE coalesce(list_bool_and(list_transform(json_extract(a.body, '$[*]'),
                                                        lambda x: json_type(x) = 'OBJECT')), true)
        END),
walk(extract_id, k, n_pages, n_objects, state) AS (
  SELECT extract_id, 0::BIGINT, 0::BIGINT, 0::BIGINT, 'go' FROM info
  UNION ALL
  SELECT w.extract_id, w.k + 1, w.n_pages + 1, w.n_objects + g.n,
         CASE WHEN g.n < g.s THEN 'end' ELSE 'go' END
  FROM walk w JOIN good g ON g.extract_id = w.extract_id AND g.k = w.k
  WHERE w.state = 'go'),
last_step AS (
  SELECT extract_id, arg_max(state, k) AS state, max(k) AS k,
         arg_max(n_pages, k) AS n_pages, arg_max(n_objects, k) AS n_objects
  FROM walk GROUP BY extract_id)
"""

PAGE_GAP_REPORT_SQL = _PAGING_CTES + """,
refetched AS (
  SELECT extract_id, (COUNT(*) FILTER (WHERE n_ok > 1))::BIGINT AS r FROM answered GROUP BY extract_id)
SELECT i.extract_id, i.filter_field, i.filter_value, i.n_fetches, i.n_error_fetches,
       coalesce(r.r, 0)::BIGINT AS n_refetched_offsets,
       l.n_pages::BIGINT AS n_pages, l.n_objects::BIGINT AS n_objects,
       l.state = 'end' AS ok,
       CASE WHEN l.state = 'end' THEN NULL ELSE l.k * i.s END::BIGINT AS first_bad_offset
FROM info i JOIN last_step l USING (extract_id) LEFT JOIN refetched r USING (extract_id)
"""

# Keys served per release by the objects of landable extracts, against the
# keys each release declares.
SCHEMA_DRIFT_REPORT_SQL = _PAGING_CTES + """,
kept AS (
  SELECT g.release_id, g.body FROM good g JOIN last_step l USING (extract_id)
  WHERE l.state = 'end' AND g.k < l.n_pages),
objects AS (SELECT release_id, unnest(json_extract(body, '$[*]')) AS obj FROM kept),
served AS (
  SELECT release_id, key, COUNT(*)::BIGINT AS n_objects
  FROM (SELECT release_id, unnest(json_keys(obj)) AS key FROM objects) GROUP BY ALL),
totals AS (SELECT release_id, COUNT(*)::BIGINT AS n_total_objects FROM objects GROUP BY ALL),
declared AS (SELECT DISTINCT release_id, unnest(source_columns) AS key FROM rx_releases)
SELECT coalesce(s.release_id, d.release_id) AS release_id, coalesce(s.key, d.key) AS key,
       d.key IS NOT NULL AS declared, coalesce(s.n_objects, 0)::BIGINT AS n_objects,
       coalesce(t.n_total_objects, 0)::BIGINT AS n_total_objects
FROM served s FULL OUTER JOIN declared d ON s.release_id = d.release_id AND s.key = d.key
LEFT JOIN totals t ON t.release_id = coalesce(s.release_id, d.release_id)
"""

# Every object of the kept pages of landable extracts as text columns: the
# source columns in source order, then the one further key the pages carry.
JSON_PAGES_SCAN_SQL = _PAGING_CTES + """,
kept AS (
  SELECT g.extract_id, g.release_id, g.k * g.s AS page_offset, g.body
  FROM good g JOIN last_step l USING (extract_id)
  WHERE l.state = 'end' AND g.k < l.n_pages),
objects AS (
  SELECT extract_id, release_id, page_offset, unnest(json_extract(body, '$[*]')) AS obj FROM kept)
SELECT extract_id, release_id, page_offset, """ + ", ".join(
    f"json_extract_string(obj, '$.{key}') AS {key}"
    for key in SOURCE_COLUMNS + ("Prscrbr_Crdntls",)) + """
FROM objects
"""
