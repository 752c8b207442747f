-- Ranked players with standing, display name and profile level.
WITH lp AS (
  SELECT ingested_at, raw_json, CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc FROM league_entries_raw
), ap AS (
  SELECT ingested_at, raw_json, CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc FROM accounts_raw
), sp AS (
  SELECT ingested_at, raw_json, CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc FROM summoners_raw
), l AS (
  SELECT doc ->> 'puuid' AS puuid, doc ->> 'tier' AS tier, doc ->> 'rank' AS rank, CAST(doc ->> 'leaguePoints' AS BIGINT) AS league_points,
         CAST(doc ->> 'wins' AS BIGINT) AS wins, CAST(doc ->> 'losses' AS BIGINT) AS losses
  FROM lp WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
), a AS (
  SELECT doc ->> 'puuid' AS puuid, doc ->> 'gameName' AS game_name, doc ->> 'tagLine' AS tag_line
  FROM ap WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
), s AS (
  SELECT doc ->> 'puuid' AS puuid, CAST(doc ->> 'summonerLevel' AS BIGINT) AS summoner_level, CAST(doc ->> 'profileIconId' AS BIGINT) AS profile_icon_id
  FROM sp WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
)
SELECT l.puuid, tier, rank, league_points, wins, losses, game_name, tag_line, summoner_level, profile_icon_id
FROM l LEFT JOIN a ON a.puuid = l.puuid LEFT JOIN s ON s.puuid = l.puuid
