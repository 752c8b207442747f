-- One typed row per match from stored match detail documents: earliest usable copy per match id.
WITH parsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_details_raw
), keyed AS (
  SELECT ingested_at, doc, json_extract_string(doc, '$.metadata.matchId') AS match_id
  FROM parsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
), firsts AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at) = 1
)
SELECT match_id,
       json_extract_string(doc, '$.metadata.dataVersion') AS data_version,
       json_extract_string(doc, '$.info.endOfGameResult') AS end_of_game_result,
       CAST(json_extract(doc, '$.info.gameCreation') AS BIGINT) AS game_creation,
       CAST(json_extract(doc, '$.info.gameDuration') AS BIGINT) AS game_duration,
       CAST(json_extract(doc, '$.info.gameEndTimestamp') AS BIGINT) AS game_end_timestamp,
       CAST(json_extract(doc, '$.info.gameId') AS BIGINT) AS game_id,
       json_extract_string(doc, '$.info.gameMode') AS game_mode,
       json_extract_string(doc, '$.info.gameName') AS game_name,
       CAST(json_extract(doc, '$.info.gameStartTimestamp') AS BIGINT) AS game_start_timestamp,
       json_extract_string(doc, '$.info.gameType') AS game_type,
       json_extract_string(doc, '$.info.gameVersion') AS game_version,
       CAST(json_extract(doc, '$.info.mapId') AS BIGINT) AS map_id,
       json_extract_string(doc, '$.info.platformId') AS platform_id,
       CAST(json_extract(doc, '$.info.queueId') AS BIGINT) AS queue_id,
       json_extract_string(doc, '$.info.tournamentCode') AS tournament_code
FROM firsts
