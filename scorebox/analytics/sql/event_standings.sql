-- The league table of every event and season.
WITH sides AS (
    SELECT event_name, season, match_id, match_winner_id,
        unnest([team1_id, team2_id]) AS team_id,
        unnest([team2_id, team1_id]) AS opponent_id
    FROM dw_match_info
    WHERE event_name IS NOT NULL AND season IS NOT NULL AND team1_id <> team2_id
), batting AS (
    SELECT match_id, batting_team_id,
        coalesce(sum(runs_total), 0) AS runs,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal
    FROM dw_match_innings
    WHERE inning_id IN (1, 2)
    GROUP BY ALL
)
SELECT event_name, season, team_id,
    count(*) AS played,
    count(*) FILTER (match_winner_id = team_id) AS won,
    count(*) FILTER (match_winner_id = opponent_id) AS lost,
    played + won - lost AS points,
    coalesce(6 * sum(own.runs) / nullif(sum(own.legal), 0), 0)
        - coalesce(6 * sum(other.runs) / nullif(sum(other.legal), 0), 0) AS net_run_rate,
    (rank() OVER (PARTITION BY event_name, season ORDER BY points DESC))::INT AS standing
FROM sides
LEFT JOIN batting AS own ON sides.match_id = own.match_id AND team_id = own.batting_team_id
LEFT JOIN batting AS other
    ON sides.match_id = other.match_id AND opponent_id = other.batting_team_id
GROUP BY event_name, season, team_id
