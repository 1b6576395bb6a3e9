-- The matches that a load adds. Leaves out match_id: the load chooses the new keys.
WITH team_keys AS (
    SELECT team_name, min(team_id) AS team_id FROM dw_teams GROUP BY team_name
), resolved AS (
    SELECT *,
        (SELECT team_id FROM team_keys WHERE team_name = team1) AS team1_id,
        (SELECT team_id FROM team_keys WHERE team_name = team2) AS team2_id,
        (SELECT team_id FROM team_keys WHERE team_name = toss_winner) AS toss_winner_id,
        (SELECT team_id FROM team_keys WHERE team_name = match_winner) AS match_winner_id,
        (SELECT min(player_id) FROM dw_players WHERE player_name = pom) AS pom_id
    FROM stg_match_info ANTI JOIN dw_match_info USING (filename)
)
SELECT filename, match_type, gender, season, city, venue, match_date, team1_id, team2_id,
    toss_winner_id, toss_decision, match_winner_id, margin, event_name, event_type, pom_id
FROM resolved
WHERE team1_id IS NOT NULL AND team2_id IS NOT NULL AND toss_winner_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY filename
    ORDER BY match_type NULLS FIRST, gender NULLS FIRST, season NULLS FIRST, city NULLS FIRST,
        venue NULLS FIRST, match_date NULLS FIRST, team1, team2, toss_winner,
        toss_decision NULLS FIRST, match_winner NULLS FIRST, margin, event_name NULLS FIRST,
        event_type NULLS FIRST, pom NULLS FIRST
)
