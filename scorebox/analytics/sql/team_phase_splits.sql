-- Each team's T20 scoring in the powerplay, middle and death overs, beside the season's.
SELECT batting_team_id, season, gender,
    CASE
        WHEN is_powerplay = 1 THEN 'powerplay'
        WHEN over_no BETWEEN 17 AND 20 THEN 'death'
        ELSE 'middle'
    END AS phase,
    coalesce(sum(runs_total), 0)::BIGINT AS runs,
    count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal_balls,
    count(dismissal_kind) AS wickets_lost,
    coalesce(6 * runs / nullif(legal_balls, 0), 0) AS run_rate,
    coalesce(6 * sum(runs) OVER all_teams / nullif(sum(legal_balls) OVER all_teams, 0), 0)
        AS overall_run_rate
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE upper(match_type) = 'T20' AND over_no IS NOT NULL
GROUP BY batting_team_id, season, gender, phase
WINDOW all_teams AS (PARTITION BY season, gender, phase)
