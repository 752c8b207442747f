-- One row per frame of the earliest usable copy of each stored timeline, numbered from zero.
WITH parsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_timelines_raw
), firsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, doc
  FROM parsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
)
SELECT match_id, CAST(pos - 1 AS BIGINT) AS frame_index, CAST(f ->> 'timestamp' AS BIGINT) AS timestamp
FROM (
  SELECT match_id, unnest(json_extract(doc, '$.info.frames[*]')) AS f,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.frames') AS BIGINT))) AS pos
  FROM firsts
  WHERE json_type(doc, '$.info.frames') = 'ARRAY'
)
