-- Rows of the three player tables after one load.
SELECT 'league_entries' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH parsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM league_entries_raw
)
SELECT doc ->> 'puuid' AS puuid, doc ->> 'leagueId' AS league_id, doc ->> 'queueType' AS queue_type,
       doc ->> 'tier' AS tier, doc ->> 'rank' AS rank,
       CAST(doc ->> 'leaguePoints' AS BIGINT) AS league_points,
       CAST(doc ->> 'wins' AS BIGINT) AS wins, CAST(doc ->> 'losses' AS BIGINT) AS losses,
       CASE WHEN json_type(doc, '$.veteran') IS NULL OR json_type(doc, '$.veteran') = 'NULL' THEN NULL ELSE json_type(doc, '$.veteran') = 'BOOLEAN' AND doc ->> 'veteran' = 'true' END AS is_veteran,
       CASE WHEN json_type(doc, '$.inactive') IS NULL OR json_type(doc, '$.inactive') = 'NULL' THEN NULL ELSE json_type(doc, '$.inactive') = 'BOOLEAN' AND doc ->> 'inactive' = 'true' END AS is_inactive,
       CASE WHEN json_type(doc, '$.freshBlood') IS NULL OR json_type(doc, '$.freshBlood') = 'NULL' THEN NULL ELSE json_type(doc, '$.freshBlood') = 'BOOLEAN' AND doc ->> 'freshBlood' = 'true' END AS is_fresh_blood,
       CASE WHEN json_type(doc, '$.hotStreak') IS NULL OR json_type(doc, '$.hotStreak') = 'NULL' THEN NULL ELSE json_type(doc, '$.hotStreak') = 'BOOLEAN' AND doc ->> 'hotStreak' = 'true' END AS is_hot_streak
FROM parsed
WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
) t
UNION ALL
SELECT 'summoners' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH parsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM summoners_raw
)
SELECT doc ->> 'puuid' AS puuid,
       CAST(doc ->> 'profileIconId' AS BIGINT) AS profile_icon_id,
       CAST(doc ->> 'revisionDate' AS BIGINT) AS revision_date,
       CAST(doc ->> 'summonerLevel' AS BIGINT) AS summoner_level
FROM parsed
WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
) t
UNION ALL
SELECT 'accounts' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH parsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM accounts_raw
)
SELECT doc ->> 'puuid' AS puuid, doc ->> 'gameName' AS game_name, doc ->> 'tagLine' AS tag_line
FROM parsed
WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
) t
