-- Each player's unbroken spells with one team, for club and country separately.
WITH at_crease AS (
    SELECT unnest([batter, non_striker]) AS player_name, match_id, batting_team_id AS team_id
    FROM dw_match_innings
), appearances AS (
    SELECT DISTINCT player_name, lower(event_type) AS event_type, match_date, match_id, team_id
    FROM at_crease JOIN dw_match_info USING (match_id)
    WHERE player_name IS NOT NULL AND match_date IS NOT NULL
), moves AS (
    SELECT *, team_id IS DISTINCT FROM lag(team_id) OVER (
        PARTITION BY player_name, event_type ORDER BY match_date, match_id, team_id
    ) AS moved
    FROM appearances
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (
        PARTITION BY player_name, event_type ORDER BY match_date, match_id, team_id
    ))::INT AS spell_no
    FROM moves
)
SELECT player_name, event_type, spell_no, team_id,
    min(match_date) AS first_date,
    max(match_date) AS last_date,
    lead(min(match_date)) OVER (PARTITION BY player_name, event_type ORDER BY spell_no) AS valid_to,
    count(*) AS matches
FROM numbered
GROUP BY player_name, event_type, spell_no, team_id
