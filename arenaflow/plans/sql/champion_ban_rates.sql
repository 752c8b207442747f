-- Per patch and banned champion: bans, matches with such a ban and the share of the patch's matches.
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
), kept AS (
  SELECT match_id, CAST(b ->> 'championId' AS BIGINT) AS champion_id FROM bans
  QUALIFY row_number() OVER (PARTITION BY match_id, team_id, CAST(b ->> 'pickTurn' AS BIGINT) ORDER BY bpos) = 1
), per_patch AS (SELECT patch, count(*) AS n FROM matches GROUP BY patch)
SELECT m.patch, k.champion_id, CAST(count(*) AS BIGINT) AS bans, CAST(count(DISTINCT k.match_id) AS BIGINT) AS matches_banned,
       count(DISTINCT k.match_id) / any_value(p.n) AS ban_rate
FROM kept k JOIN matches m ON m.match_id = k.match_id JOIN per_patch p ON p.patch = m.patch
WHERE k.champion_id <> -1
GROUP BY m.patch, k.champion_id
