-- Nearest frame (within two minutes, ties to the earlier time then lower index) per participant and checkpoint.
WITH tparsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_timelines_raw
), tfirsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, doc
  FROM tparsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
), frames AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.frames[*]')) AS f,
         unnest(generate_series(0, CAST(json_array_length(doc, '$.info.frames') AS BIGINT) - 1)) AS frame_index
  FROM tfirsts
  WHERE json_type(doc, '$.info.frames') = 'ARRAY'
), pkeys AS (
  SELECT match_id, frame_index, CAST(f ->> 'timestamp' AS BIGINT) AS timestamp, f,
         unnest(json_keys(f, '$.participantFrames')) AS pkey
  FROM frames
  WHERE json_type(f, '$.participantFrames') = 'OBJECT'
), pframes AS (
  SELECT match_id, frame_index, timestamp, CAST(pkey AS BIGINT) AS participant_id,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'totalGold' AS BIGINT) AS total_gold,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'xp' AS BIGINT) AS xp,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'level' AS BIGINT) AS level,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'minionsKilled' AS BIGINT) AS minions_killed,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'jungleMinionsKilled' AS BIGINT) AS jungle_minions_killed,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'currentGold' AS BIGINT) AS current_gold
  FROM pkeys
), checkpoints AS (
  SELECT unnest([5, 10, 15, 20]) AS interval_min
), snaps AS (
  SELECT p.match_id, p.participant_id, CAST(c.interval_min AS BIGINT) AS interval_min, p.frame_index, p.timestamp,
         p.total_gold, p.xp, p.level, p.minions_killed, p.jungle_minions_killed, p.current_gold
  FROM pframes p CROSS JOIN checkpoints c
  WHERE p.timestamp > 0 AND abs(p.timestamp - c.interval_min * 60000) <= 120000
  QUALIFY row_number() OVER (PARTITION BY p.match_id, p.participant_id, c.interval_min
                             ORDER BY abs(p.timestamp - c.interval_min * 60000), p.timestamp, p.frame_index) = 1
)
SELECT * FROM snaps
