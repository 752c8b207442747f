-- Stored raw rows that normalization cannot use, with the reason.
SELECT * FROM (
SELECT 'league_entries_raw' AS table_name, puuid AS key, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'OBJECT' OR json_type(raw_json, '$.puuid') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END AS reason
FROM league_entries_raw
UNION ALL
SELECT 'accounts_raw' AS table_name, puuid AS key, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'OBJECT' OR json_type(raw_json, '$.puuid') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END AS reason
FROM accounts_raw
UNION ALL
SELECT 'summoners_raw' AS table_name, puuid AS key, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'OBJECT' OR json_type(raw_json, '$.puuid') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END AS reason
FROM summoners_raw
UNION ALL
SELECT 'match_details_raw' AS table_name, match_id AS key, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'OBJECT' OR json_type(raw_json, '$.metadata.matchId') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END AS reason
FROM match_details_raw
UNION ALL
SELECT 'match_timelines_raw' AS table_name, match_id AS key, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'OBJECT' OR json_type(raw_json, '$.metadata.matchId') IS DISTINCT FROM 'VARCHAR' THEN 'no_key' END AS reason
FROM match_timelines_raw
UNION ALL
SELECT 'match_ids_raw', puuid, ingested_at, status_code,
       CASE WHEN NOT json_valid(raw_json) THEN 'invalid_json'
            WHEN json_type(raw_json) <> 'ARRAY'
                 OR COALESCE(list_bool_or(list_transform(json_extract(raw_json, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')), false)
            THEN 'not_list' END
FROM match_ids_raw
) r WHERE reason IS NOT NULL
