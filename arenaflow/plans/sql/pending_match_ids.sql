-- Listed match ids lacking a stored detail or timeline row.
WITH lists AS (
  SELECT raw_json FROM match_ids_raw
  WHERE json_valid(raw_json) AND json_type(raw_json) = 'ARRAY'
    AND NOT list_bool_or(list_transform(json_extract(raw_json, '$[*]'), lambda x: json_type(x) <> 'VARCHAR'))
), ids AS (
  SELECT DISTINCT unnest(json_extract_string(raw_json, '$[*]')) AS match_id FROM lists
)
SELECT match_id,
       match_id NOT IN (SELECT match_id FROM match_details_raw WHERE match_id IS NOT NULL) AS missing_detail,
       match_id NOT IN (SELECT match_id FROM match_timelines_raw WHERE match_id IS NOT NULL) AS missing_timeline
FROM ids
WHERE match_id IS NOT NULL
  AND (match_id NOT IN (SELECT match_id FROM match_details_raw WHERE match_id IS NOT NULL)
       OR match_id NOT IN (SELECT match_id FROM match_timelines_raw WHERE match_id IS NOT NULL))
