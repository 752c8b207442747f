-- Timeline events per type and game minute, with the matches they occur in.
WITH tparsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_timelines_raw
),
tfirsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, doc
  FROM tparsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
),
frames AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.frames[*]')) AS f,
         unnest(generate_series(0, CAST(json_array_length(doc, '$.info.frames') AS BIGINT) - 1)) AS frame_index
  FROM tfirsts
  WHERE json_type(doc, '$.info.frames') = 'ARRAY'
),
events AS (
  SELECT match_id, frame_index, unnest(json_extract(f, '$.events[*]')) AS e,
         unnest(generate_series(0, CAST(json_array_length(f, '$.events') AS BIGINT) - 1)) AS event_index
  FROM frames
  WHERE json_type(f, '$.events') = 'ARRAY'
)
SELECT e ->> 'type' AS type, CAST(floor(CAST(e ->> 'timestamp' AS BIGINT) / 60000) AS BIGINT) AS minute,
       CAST(count(*) AS BIGINT) AS events, CAST(count(DISTINCT match_id) AS BIGINT) AS matches
FROM events WHERE e ->> 'type' IS NOT NULL AND e ->> 'timestamp' IS NOT NULL GROUP BY ALL
