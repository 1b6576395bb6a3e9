-- The number of violations of each natural key and each reference.
WITH team_ids AS (SELECT team_id FROM dw_teams)
SELECT 'repeated_team_name' AS check_name, count(team_name) AS violations
    FROM (SELECT team_name FROM dw_teams GROUP BY team_name HAVING count(*) > 1)
UNION ALL SELECT 'repeated_player_name', count(player_name)
    FROM (SELECT player_name FROM dw_players GROUP BY player_name HAVING count(*) > 1)
UNION ALL SELECT 'repeated_filename', count(filename)
    FROM (SELECT filename FROM dw_match_info GROUP BY filename HAVING count(*) > 1)
UNION ALL SELECT 'repeated_ball', count(over_no)
    FROM (
        SELECT over_no FROM dw_match_innings
        GROUP BY match_id, inning_id, over_no, ball_in_over HAVING count(*) > 1
    )
UNION ALL SELECT 'match_unknown_team', count(*)
    FROM dw_match_info
    WHERE team1_id NOT IN (FROM team_ids) OR team2_id NOT IN (FROM team_ids)
        OR toss_winner_id NOT IN (FROM team_ids) OR match_winner_id NOT IN (FROM team_ids)
UNION ALL SELECT 'match_unknown_pom', count(pom_id)
    FROM dw_match_info ANTI JOIN dw_players ON pom_id = player_id
UNION ALL SELECT 'delivery_unknown_match', count(*)
    FROM dw_match_innings ANTI JOIN dw_match_info USING (match_id)
UNION ALL SELECT 'delivery_wrong_team', count(*)
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE batting_team_id NOT IN (team1_id, team2_id)
UNION ALL SELECT 'delivery_unknown_batter', count(batter)
    FROM dw_match_innings ANTI JOIN dw_players ON batter = player_name
