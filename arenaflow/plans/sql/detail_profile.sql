-- Rows, participants dropped for a blank position, matches, champions on either side and lanes of the detail rows.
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
placed AS (
  SELECT * FROM core WHERE team_position IS NOT NULL AND team_position <> ''
),
detail AS (
  SELECT a.match_id, a.participant_id AS pa, b.participant_id AS pb,
         a.champion_id AS champion_a_id, a.champion_name AS champion_a_name,
         b.champion_id AS champion_b_id, b.champion_name AS champion_b_name, a.team_position AS lane, a.win AS win_a,
         a.kills AS kills_a, b.kills AS kills_b, a.deaths AS deaths_a, b.deaths AS deaths_b,
         a.assists AS assists_a, b.assists AS assists_b, a.gold_earned AS gold_earned_a, b.gold_earned AS gold_earned_b,
         a.total_damage_dealt_to_champions AS total_damage_dealt_to_champions_a,
         b.total_damage_dealt_to_champions AS total_damage_dealt_to_champions_b,
         a.total_minions_killed AS total_minions_killed_a, b.total_minions_killed AS total_minions_killed_b,
         a.vision_score AS vision_score_a, b.vision_score AS vision_score_b
  FROM placed a JOIN placed b ON a.match_id = b.match_id AND a.team_position = b.team_position
  WHERE a.team_id = 100 AND b.team_id = 200
), champs AS (
  SELECT champion_a_id AS c FROM detail UNION ALL SELECT champion_b_id FROM detail
)
SELECT (SELECT CAST(count(*) AS BIGINT) FROM detail) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM core WHERE team_position IS NULL OR team_position = '') AS filtered_rows,
       (SELECT CAST(count(DISTINCT match_id) AS BIGINT) FROM detail) AS matches,
       (SELECT CAST(count(DISTINCT c) AS BIGINT) FROM champs) AS champions,
       (SELECT array_to_string(list_sort(list_distinct(list(lane))), ', ') FROM detail) AS lanes
