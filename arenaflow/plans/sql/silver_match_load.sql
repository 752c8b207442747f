-- Rows of the five match tables after one load.
SELECT 'matches' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
) t
UNION ALL
SELECT 'match_participants' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
WITH parsed AS (
  SELECT ingested_at,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM match_details_raw
), firsts AS (
  SELECT json_extract_string(doc, '$.metadata.matchId') AS match_id, doc
  FROM parsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.metadata.matchId') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(doc, '$.metadata.matchId') ORDER BY ingested_at) = 1
), elements AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.participants[*]')) AS p,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.participants') AS BIGINT))) AS pos
  FROM firsts
  WHERE json_type(doc, '$.info.participants') = 'ARRAY'
), typed AS (
  SELECT match_id, pos,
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
)
SELECT match_id, participant_id, team_id, puuid, champion_id, champion_name, team_position, win, kills, deaths,
       assists, gold_earned, total_damage_dealt_to_champions, total_minions_killed, vision_score
FROM typed
WHERE participant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY match_id, participant_id ORDER BY pos) = 1
) t
UNION ALL
SELECT 'match_teams' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
tarr AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.teams[*]')) AS t,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.teams') AS BIGINT))) AS tpos
  FROM firsts WHERE json_type(doc, '$.info.teams') = 'ARRAY'
), teams AS (
  SELECT match_id, CAST(t ->> 'teamId' AS BIGINT) AS team_id, CAST(t ->> 'win' AS BOOLEAN) AS win, t
  FROM tarr WHERE t ->> 'teamId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(t ->> 'teamId' AS BIGINT) ORDER BY tpos) = 1
)
SELECT match_id, team_id, win FROM teams
) t
UNION ALL
SELECT 'match_teams_bans' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
tarr AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.teams[*]')) AS t,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.teams') AS BIGINT))) AS tpos
  FROM firsts WHERE json_type(doc, '$.info.teams') = 'ARRAY'
), teams AS (
  SELECT match_id, CAST(t ->> 'teamId' AS BIGINT) AS team_id, CAST(t ->> 'win' AS BOOLEAN) AS win, t
  FROM tarr WHERE t ->> 'teamId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(t ->> 'teamId' AS BIGINT) ORDER BY tpos) = 1
), bans AS (
  SELECT match_id, team_id, unnest(json_extract(t, '$.bans[*]')) AS b,
         unnest(generate_series(1, CAST(json_array_length(t, '$.bans') AS BIGINT))) AS bpos
  FROM teams WHERE json_type(t, '$.bans') = 'ARRAY'
)
SELECT match_id, team_id, CAST(b ->> 'championId' AS BIGINT) AS champion_id, CAST(b ->> 'pickTurn' AS BIGINT) AS pick_turn
FROM bans
QUALIFY row_number() OVER (PARTITION BY match_id, team_id, CAST(b ->> 'pickTurn' AS BIGINT) ORDER BY bpos) = 1
) t WHERE pick_turn IS NOT NULL
UNION ALL
SELECT 'match_teams_objectives' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM (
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
tarr AS (
  SELECT match_id, unnest(json_extract(doc, '$.info.teams[*]')) AS t,
         unnest(generate_series(1, CAST(json_array_length(doc, '$.info.teams') AS BIGINT))) AS tpos
  FROM firsts WHERE json_type(doc, '$.info.teams') = 'ARRAY'
), teams AS (
  SELECT match_id, CAST(t ->> 'teamId' AS BIGINT) AS team_id, CAST(t ->> 'win' AS BOOLEAN) AS win, t
  FROM tarr WHERE t ->> 'teamId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(t ->> 'teamId' AS BIGINT) ORDER BY tpos) = 1
), objs AS (
  SELECT match_id, team_id, t, unnest(json_keys(t, '$.objectives')) AS name
  FROM teams WHERE json_type(t, '$.objectives') = 'OBJECT'
)
SELECT match_id, team_id,
       CASE WHEN regexp_matches(name, '^[A-Z]') THEN substr(lower(regexp_replace(name, '([A-Z])', '_\1', 'g')), 2)
            ELSE lower(regexp_replace(name, '([A-Z])', '_\1', 'g')) END AS objective_name,
       CAST(json_extract(t, '/objectives/' || name) ->> 'first' AS BOOLEAN) AS is_first,
       CAST(json_extract(t, '/objectives/' || name) ->> 'kills' AS BIGINT) AS kills
FROM objs
) t
