-- Ranked players per queue, tier and division, with mean points and share of the queue.
WITH lparsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM league_entries_raw
), league AS (
  SELECT doc ->> 'queueType' AS queue_type, doc ->> 'tier' AS tier, doc ->> 'rank' AS rank, CAST(doc ->> 'leaguePoints' AS BIGINT) AS lp
  FROM lparsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
)
SELECT queue_type, tier, rank, CAST(count(*) AS BIGINT) AS players, avg(lp) AS avg_league_points,
       count(*) / sum(count(*)) OVER (PARTITION BY queue_type) AS share
FROM league GROUP BY queue_type, tier, rank
