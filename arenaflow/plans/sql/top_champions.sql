-- Ten most-picked champion names over all participants of the usable match documents.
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
), core AS (
  SELECT match_id, p ->> 'championName' AS champion_name
  FROM elements
  WHERE p ->> 'participantId' IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY match_id, CAST(p ->> 'participantId' AS BIGINT) ORDER BY pos) = 1
), picks AS (
  SELECT champion_name, count(*) AS picks FROM core GROUP BY champion_name
)
SELECT CAST(row_number() OVER (ORDER BY picks DESC, champion_name ASC NULLS FIRST) AS BIGINT) AS rank, champion_name, picks
FROM picks
QUALIFY rank <= 10
