-- Rows each raw table receives from one ingestion run over the landing tables.
WITH accepted AS (
  SELECT request_key,
         CASE endpoint
           WHEN '/riot/account/v1/accounts/by-puuid/{puuid}' THEN 'accounts_raw'
           WHEN '/lol/summoner/v4/summoners/by-puuid/{puuid}' THEN 'summoners_raw'
           WHEN '/lol/match/v5/matches/by-puuid/{puuid}/ids' THEN 'match_ids_raw'
           WHEN '/lol/match/v5/matches/{matchId}' THEN 'match_details_raw'
           WHEN '/lol/match/v5/matches/{matchId}/timeline' THEN 'match_timelines_raw' END AS target
  FROM api_responses
  WHERE COALESCE(json_valid(body), false) AND status_code NOT IN (401, 403, 429) AND status_code < 500
    AND (status_code <> 200 OR contains(lower(content_type), 'application/json'))
), stored AS (
  SELECT 'accounts_raw' AS target, puuid AS k FROM accounts_raw
  UNION ALL SELECT 'summoners_raw', puuid FROM summoners_raw
  UNION ALL SELECT 'match_ids_raw', puuid FROM match_ids_raw
  UNION ALL SELECT 'match_details_raw', match_id FROM match_details_raw
  UNION ALL SELECT 'match_timelines_raw', match_id FROM match_timelines_raw
), fresh AS (
  SELECT DISTINCT a.target, a.request_key FROM accepted a
  WHERE a.target IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM stored s WHERE s.target = a.target AND s.k = a.request_key)
), pages AS (
  SELECT region, queue, tier, division, page, body FROM league_pages WHERE status_code = 200
  QUALIFY row_number() OVER (PARTITION BY region, queue, tier, division, page ORDER BY fetched_at DESC, body) = 1
), typed AS (
  SELECT *, CASE WHEN json_valid(body) THEN json_type(body) END AS kind,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n
  FROM pages
), stops AS (
  SELECT region, queue, tier, division, min(page) AS stop FROM typed WHERE kind = 'ARRAY' AND n = 0 GROUP BY ALL
), entries AS (
  SELECT unnest(json_extract(t.body, '$[*]')) AS e
  FROM typed t LEFT JOIN stops s USING (region, queue, tier, division)
  WHERE t.kind = 'ARRAY' AND (s.stop IS NULL OR t.page < s.stop)
), ladder AS (
  SELECT DISTINCT e ->> 'puuid' AS puuid FROM entries
  WHERE json_type(e, '$.puuid') = 'VARCHAR'
    AND e ->> 'puuid' NOT IN (SELECT puuid FROM league_entries_raw WHERE puuid IS NOT NULL)
), counts AS (
  SELECT 'league_entries_raw' AS table_name, count(*) AS n FROM ladder
  UNION ALL SELECT target, count(*) FROM fresh GROUP BY target
), names AS (
  SELECT unnest(['league_entries_raw', 'accounts_raw', 'summoners_raw', 'match_ids_raw', 'match_details_raw', 'match_timelines_raw']) AS table_name
)
SELECT n.table_name, CAST(COALESCE(sum(c.n), 0) AS BIGINT) AS appended
FROM names n LEFT JOIN counts c USING (table_name) GROUP BY n.table_name
