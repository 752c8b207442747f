-- Rows, champion pairs, patches, tiers and mean support of the aggregate table.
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
lparsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM league_entries_raw
),
league AS (
  SELECT doc ->> 'puuid' AS puuid, doc ->> 'tier' AS tier
  FROM lparsed
  WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
),
votes AS (
  SELECT c.match_id, COALESCE(l.tier, 'UNKNOWN') AS tier, count(*) AS votes
  FROM core c LEFT JOIN league l ON c.puuid = l.puuid
  GROUP BY 1, 2
),
modal AS (
  SELECT match_id, tier, votes, sum(votes) OVER (PARTITION BY match_id) AS participants
  FROM votes
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY votes DESC, tier) = 1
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
),
checkpoints AS (
  SELECT unnest([5, 10, 15, 20]) AS interval_min
),
snaps AS (
  SELECT p.match_id, p.participant_id, CAST(c.interval_min AS BIGINT) AS interval_min, p.frame_index, p.timestamp,
         p.total_gold, p.xp, p.level, p.minions_killed, p.jungle_minions_killed, p.current_gold
  FROM pframes p CROSS JOIN checkpoints c
  WHERE p.timestamp > 0 AND abs(p.timestamp - c.interval_min * 60000) <= 120000
  QUALIFY row_number() OVER (PARTITION BY p.match_id, p.participant_id, c.interval_min
                             ORDER BY abs(p.timestamp - c.interval_min * 60000), p.timestamp, p.frame_index) = 1
),
intervals AS (
  SELECT d.*, CAST(c.interval_min AS BIGINT) AS interval_min,
         sa.total_gold AS total_gold_a, sb.total_gold AS total_gold_b, sa.xp AS xp_a, sb.xp AS xp_b,
         sa.level AS level_a, sb.level AS level_b, sa.minions_killed AS minions_killed_a, sb.minions_killed AS minions_killed_b,
         sa.jungle_minions_killed AS jungle_minions_killed_a, sb.jungle_minions_killed AS jungle_minions_killed_b,
         sa.current_gold AS current_gold_a, sb.current_gold AS current_gold_b
  FROM detail d CROSS JOIN checkpoints c
  LEFT JOIN core ca ON ca.match_id = d.match_id AND ca.team_id = 100 AND ca.champion_id = d.champion_a_id AND ca.team_position = d.lane
  LEFT JOIN core cb ON cb.match_id = d.match_id AND cb.team_id = 200 AND cb.champion_id = d.champion_b_id AND cb.team_position = d.lane
  LEFT JOIN snaps sa ON sa.match_id = d.match_id AND sa.participant_id = ca.participant_id AND sa.interval_min = c.interval_min
  LEFT JOIN snaps sb ON sb.match_id = d.match_id AND sb.participant_id = cb.participant_id AND sb.interval_min = c.interval_min
), agg AS (
  SELECT i.champion_a_id, i.champion_a_name, i.champion_b_id, i.champion_b_name, i.lane, i.interval_min,
         COALESCE(m.patch, 'UNKNOWN') AS patch, COALESCE(t.tier, 'UNKNOWN') AS tier, count(*) AS sample_size
  FROM intervals i LEFT JOIN matches m ON m.match_id = i.match_id LEFT JOIN modal t ON t.match_id = i.match_id
  GROUP BY ALL
)
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (champion_a_id, champion_b_id)) AS BIGINT) AS pairs,
       array_to_string(list_sort(list_distinct(list(patch))), ', ') AS patches,
       array_to_string(list_sort(list_distinct(list(tier))), ', ') AS tiers,
       round_even(avg(sample_size), 1) AS mean_sample_size
FROM agg
