-- The record between every two teams that have met, per match type and gender.
WITH meetings AS (
    SELECT match_type, gender, match_date, winner.team_name AS winner,
        least(home.team_name, away.team_name) AS team_a,
        greatest(home.team_name, away.team_name) AS team_b
    FROM dw_match_info
    JOIN dw_teams AS home ON team1_id = home.team_id
    JOIN dw_teams AS away ON team2_id = away.team_id
    LEFT JOIN dw_teams AS winner ON match_winner_id = winner.team_id
    WHERE home.team_name <> away.team_name
)
SELECT team_a, team_b, match_type, gender,
    count(*) AS played,
    count(*) FILTER (winner = team_a) AS a_wins,
    count(*) FILTER (winner = team_b) AS b_wins,
    played - a_wins - b_wins AS undecided,
    max(match_date) AS last_played
FROM meetings
GROUP BY team_a, team_b, match_type, gender
