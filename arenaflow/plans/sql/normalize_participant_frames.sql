-- One row per frame and participant key of the earliest usable copy of each timeline.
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
pkeys AS (
  SELECT match_id, frame_index, CAST(f ->> 'timestamp' AS BIGINT) AS timestamp, f,
         unnest(json_keys(f, '$.participantFrames')) AS pkey
  FROM frames
  WHERE json_type(f, '$.participantFrames') = 'OBJECT'
)
SELECT match_id, frame_index, CAST(pkey AS BIGINT) AS participant_id,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'currentGold' AS BIGINT) AS current_gold,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'goldPerSecond' AS BIGINT) AS gold_per_second,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'jungleMinionsKilled' AS BIGINT) AS jungle_minions_killed,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'level' AS BIGINT) AS level,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'minionsKilled' AS BIGINT) AS minions_killed,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'position' ->> 'x' AS BIGINT) AS position_x,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'position' ->> 'y' AS BIGINT) AS position_y,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'timeEnemySpentControlled' AS BIGINT) AS time_enemy_spent_controlled,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'totalGold' AS BIGINT) AS total_gold,
       CAST(json_extract(f, '/participantFrames/' || pkey) ->> 'xp' AS BIGINT) AS xp,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'abilityHaste' AS BIGINT) AS champion_stats_ability_haste,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'abilityPower' AS BIGINT) AS champion_stats_ability_power,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'armor' AS BIGINT) AS champion_stats_armor,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'armorPen' AS BIGINT) AS champion_stats_armor_pen,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'armorPenPercent' AS BIGINT) AS champion_stats_armor_pen_percent,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'attackDamage' AS BIGINT) AS champion_stats_attack_damage,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'attackSpeed' AS BIGINT) AS champion_stats_attack_speed,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'bonusArmorPenPercent' AS BIGINT) AS champion_stats_bonus_armor_pen_percent,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'bonusMagicPenPercent' AS BIGINT) AS champion_stats_bonus_magic_pen_percent,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'ccReduction' AS BIGINT) AS champion_stats_cc_reduction,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'cooldownReduction' AS BIGINT) AS champion_stats_cooldown_reduction,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'health' AS BIGINT) AS champion_stats_health,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'healthMax' AS BIGINT) AS champion_stats_health_max,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'healthRegen' AS BIGINT) AS champion_stats_health_regen,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'lifesteal' AS BIGINT) AS champion_stats_lifesteal,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'magicPen' AS BIGINT) AS champion_stats_magic_pen,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'magicPenPercent' AS BIGINT) AS champion_stats_magic_pen_percent,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'magicResist' AS BIGINT) AS champion_stats_magic_resist,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'movementSpeed' AS BIGINT) AS champion_stats_movement_speed,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'omnivamp' AS BIGINT) AS champion_stats_omnivamp,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'physicalVamp' AS BIGINT) AS champion_stats_physical_vamp,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'power' AS BIGINT) AS champion_stats_power,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'powerMax' AS BIGINT) AS champion_stats_power_max,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'powerRegen' AS BIGINT) AS champion_stats_power_regen,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'championStats' ->> 'spellVamp' AS BIGINT) AS champion_stats_spell_vamp,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'magicDamageDone' AS BIGINT) AS damage_stats_magic_damage_done,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'magicDamageDoneToChampions' AS BIGINT) AS damage_stats_magic_damage_done_to_champions,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'magicDamageTaken' AS BIGINT) AS damage_stats_magic_damage_taken,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'physicalDamageDone' AS BIGINT) AS damage_stats_physical_damage_done,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'physicalDamageDoneToChampions' AS BIGINT) AS damage_stats_physical_damage_done_to_champions,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'physicalDamageTaken' AS BIGINT) AS damage_stats_physical_damage_taken,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'totalDamageDone' AS BIGINT) AS damage_stats_total_damage_done,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'totalDamageDoneToChampions' AS BIGINT) AS damage_stats_total_damage_done_to_champions,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'totalDamageTaken' AS BIGINT) AS damage_stats_total_damage_taken,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'trueDamageDone' AS BIGINT) AS damage_stats_true_damage_done,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'trueDamageDoneToChampions' AS BIGINT) AS damage_stats_true_damage_done_to_champions,
       CAST(json_extract(f, '/participantFrames/' || pkey) -> 'damageStats' ->> 'trueDamageTaken' AS BIGINT) AS damage_stats_true_damage_taken
FROM pkeys
