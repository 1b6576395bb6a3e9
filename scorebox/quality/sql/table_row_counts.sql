-- The number of rows in every staging and warehouse table.
SELECT 'stg_teams' AS table_name, count(*) AS row_count FROM stg_teams
UNION ALL SELECT 'stg_players', count(*) FROM stg_players
UNION ALL SELECT 'stg_match_info', count(*) FROM stg_match_info
UNION ALL SELECT 'stg_match_innings', count(*) FROM stg_match_innings
UNION ALL SELECT 'dw_teams', count(*) FROM dw_teams
UNION ALL SELECT 'dw_players', count(*) FROM dw_players
UNION ALL SELECT 'dw_match_info', count(*) FROM dw_match_info
UNION ALL SELECT 'dw_match_innings', count(*) FROM dw_match_innings
