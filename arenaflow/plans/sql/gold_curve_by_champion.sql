-- Mean gold and experience of each champion at each game minute.
WITH parsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_details_raw
),
firsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, doc
  FROM parsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
),
matches AS (
  SELECT match_id, CAST(json_extract(doc, '$.info.gameDuration') AS BIGINT) AS game_duration,
         CAST(json_extract(doc, '$.info.queueId') AS BIGINT) AS queue_id,
         CAST(json_extract(doc, '$.info.gameCreation') AS BIGINT) AS game_creation,
         json_extract_string(doc, '$.info.gameVersion') AS game_version,
         CASE WHEN json_extract_string(doc, '$.info.gameVersion') IS NULL THEN 'UNKNOWN'
              WHEN strpos(json_extract_string(doc, '$.info.gameVersion'), '.') = 0 THEN json_extract_string(doc, '$.info.gameVersion')
              ELSE array_to_string(list_slice(string_split(json_extract_string(doc, '$.info.gameVersion'), '.'), 1, 2), '.') END AS patch
  FROM firsts
),
elements AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.participants[*]')) AS p,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.participants') AS BIGINT))) AS pos
  FROM firsts
  WHERE json_type(doc, '$.info.participants') = 'ARRAY'
),
core AS (
  SELECT match_id,
         CAST(p ->> 'participantId' AS BIGINT) AS participant_id,
         CAST(p ->> 'teamId' AS BIGINT) AS team_id,
         p ->> 'puuid' AS puuid,
         CAST(p ->> 'championId' AS BIGINT) AS champion_id,
         p ->> 'championName' AS champion_name,
         p ->> 'teamPosition' AS team_position,
         CAST(p ->> 'win' AS BOOLEAN) AS win,
         CAST(p ->> 'kills' AS BIGINT) AS kills,
         CAST(p ->> 'deaths' AS BIGINT) AS deaths,
         CAST(p ->> 'assists' AS BIGINT) AS assists,
         CAST(p ->> 'goldEarned' AS BIGINT) AS gold_earned,
         CAST(p ->> 'totalDamageDealtToChampions' AS BIGINT) AS total_damage_dealt_to_champions,
         CAST(p ->> 'totalMinionsKilled' AS BIGINT) AS total_minions_killed,
         CAST(p ->> 'visionScore' AS BIGINT) AS vision_score
  FROM elements
  WHERE p ->> 'participantId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(p ->> 'participantId' AS BIGINT) ORDER BY pos) = 1
),
tparsed AS (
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
pkeys AS (
  SELECT match_id, frame_index, CAST(f ->> 'timestamp' AS BIGINT) AS timestamp, f,
         unnest(json_keys(f, '$.participantFrames')) AS pkey
  FROM frames
  WHERE json_type(f, '$.participantFrames') = 'OBJECT'
),
pframes AS (
  SELECT match_id, frame_index, timestamp, CAST(pkey AS BIGINT) AS participant_id,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'totalGold' AS BIGINT) AS total_gold,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'xp' AS BIGINT) AS xp,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'level' AS BIGINT) AS level,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'minionsKilled' AS BIGINT) AS minions_killed,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'jungleMinionsKilled' AS BIGINT) AS jungle_minions_killed,
         CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'currentGold' AS BIGINT) AS current_gold
  FROM pkeys
)
SELECT c.champion_id, CAST(floor(p.timestamp / 60000) AS BIGINT) AS minute, CAST(count(*) AS BIGINT) AS frames,
       avg(p.total_gold) AS avg_total_gold, avg(p.xp) AS avg_xp
FROM pframes p JOIN core c ON c.match_id = p.match_id AND c.participant_id = p.participant_id
WHERE p.timestamp IS NOT NULL GROUP BY 1, 2
