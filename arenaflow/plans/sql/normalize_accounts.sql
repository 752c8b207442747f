-- One row per player identity: earliest usable account document per puuid, ties to the smallest text.
WITH parsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM accounts_raw
)
SELECT doc ->> 'puuid' AS puuid, doc ->> 'gameName' AS game_name, doc ->> 'tagLine' AS tag_line
FROM parsed
WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
