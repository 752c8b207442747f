-- One row per player profile: earliest usable summoner document per puuid, ties to the smallest text.
WITH parsed AS (
  SELECT ingested_at, raw_json,
         CASE WHEN json_valid(raw_json) THEN CASE WHEN json_type(raw_json) = 'OBJECT' THEN raw_json::JSON END END AS doc
  FROM summoners_raw
)
SELECT doc ->> 'puuid' AS puuid,
       CAST(doc ->> 'profileIconId' AS BIGINT) AS profile_icon_id,
       CAST(doc ->> 'revisionDate' AS BIGINT) AS revision_date,
       CAST(doc ->> 'summonerLevel' AS BIGINT) AS summoner_level
FROM parsed
WHERE doc IS NOT NULL AND json_type(doc, '$.puuid') = 'VARCHAR'
QUALIFY row_number() OVER (PARTITION BY doc ->> 'puuid' ORDER BY ingested_at, raw_json) = 1
