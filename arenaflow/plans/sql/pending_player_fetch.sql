-- Known ladder players (distinct non-null keys) without a row in each player table.
WITH known AS (SELECT DISTINCT puuid FROM league_entries_raw WHERE puuid IS NOT NULL)
SELECT puuid, 'accounts_raw' AS target FROM known WHERE puuid NOT IN (SELECT puuid FROM accounts_raw WHERE puuid IS NOT NULL)
UNION ALL
SELECT puuid, 'summoners_raw' FROM known WHERE puuid NOT IN (SELECT puuid FROM summoners_raw WHERE puuid IS NOT NULL)
UNION ALL
SELECT puuid, 'match_ids_raw' FROM known WHERE puuid NOT IN (SELECT puuid FROM match_ids_raw WHERE puuid IS NOT NULL)
