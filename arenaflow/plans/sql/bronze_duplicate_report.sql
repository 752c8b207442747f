-- Raw-table keys stored more than once, with rows, distinct documents and distinct write batches.
SELECT 'league_entries_raw' AS table_name, puuid AS key, count(*) AS rows, count(DISTINCT raw_json) AS distinct_docs, count(DISTINCT ingested_at) AS batches FROM league_entries_raw GROUP BY puuid HAVING count(*) > 1
UNION ALL SELECT 'accounts_raw', puuid, count(*), count(DISTINCT raw_json), count(DISTINCT ingested_at) FROM accounts_raw GROUP BY puuid HAVING count(*) > 1
UNION ALL SELECT 'summoners_raw', puuid, count(*), count(DISTINCT raw_json), count(DISTINCT ingested_at) FROM summoners_raw GROUP BY puuid HAVING count(*) > 1
UNION ALL SELECT 'match_ids_raw', puuid, count(*), count(DISTINCT raw_json), count(DISTINCT ingested_at) FROM match_ids_raw GROUP BY puuid HAVING count(*) > 1
UNION ALL SELECT 'match_details_raw', match_id, count(*), count(DISTINCT raw_json), count(DISTINCT ingested_at) FROM match_details_raw GROUP BY match_id HAVING count(*) > 1
UNION ALL SELECT 'match_timelines_raw', match_id, count(*), count(DISTINCT raw_json), count(DISTINCT ingested_at) FROM match_timelines_raw GROUP BY match_id HAVING count(*) > 1
