-- Keys each keyed raw table receives: accepted responses for keys it does not hold yet.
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
)
SELECT target, request_key FROM fresh
