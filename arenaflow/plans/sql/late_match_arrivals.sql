-- Matches whose detail document was first stored more than seven days after the game ended.
WITH parsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_details_raw
), firsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, ingested_at,
         CAST(json_extract(doc, '$.info.gameEndTimestamp') AS BIGINT) AS game_end_timestamp
  FROM parsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
)
SELECT match_id, game_end_timestamp, ingested_at,
       (epoch_us(ingested_at) / 1000.0 - game_end_timestamp) / 3600000.0 AS lag_hours
FROM firsts
WHERE game_end_timestamp IS NOT NULL AND (epoch_us(ingested_at) / 1000.0 - game_end_timestamp) / 3600000.0 > 168
