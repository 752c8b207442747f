-- Every challenge key of the participants with its column name, value type and how many hold it.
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
), parts AS (
  SELECT match_id, p FROM elements
  WHERE p ->> 'participantId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(p ->> 'participantId' AS BIGINT) ORDER BY pos) = 1
), vals AS (
  SELECT key, json_extract(p, '/challenges/' || key) AS v
  FROM (SELECT p, unnest(json_keys(p, '$.challenges')) AS key FROM parts WHERE json_type(p, '$.challenges') = 'OBJECT')
), typed AS (
  SELECT key, json_type(v) AS t,
         CASE WHEN json_type(v) = 'ARRAY' THEN NOT COALESCE(list_bool_or(list_transform(json_extract(v, '$[*]'), lambda x: json_type(x) NOT IN ('BIGINT', 'UBIGINT'))), false) END AS int_array
  FROM vals WHERE json_type(v) <> 'NULL'
)
SELECT key AS challenge_key,
       'challenges_' || CASE WHEN regexp_matches(key, '^[A-Z]') THEN substr(lower(regexp_replace(key, '([A-Z])', '_\1', 'g')), 2)
                             ELSE lower(regexp_replace(key, '([A-Z])', '_\1', 'g')) END AS column_name,
       CASE WHEN bool_and(t IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(t IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(t = 'ARRAY' AND int_array) THEN 'array<bigint>'
            ELSE 'string' END AS value_type,
       CAST(count(*) AS BIGINT) AS participants
FROM typed GROUP BY key
