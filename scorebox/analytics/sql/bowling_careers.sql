-- Each player's bowling record per format.
WITH balls AS (
    SELECT * FROM dw_match_innings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, inning_id, over_no, ball_in_over
        ORDER BY batting_team_id DESC, batter DESC, bowler DESC, non_striker DESC,
            runs_batter DESC, extra_type DESC, runs_extras DESC, runs_total DESC,
            dismissal_kind DESC, out_player DESC
    )
), spells AS (
    SELECT match_id, inning_id, bowler AS player_name,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal,
        coalesce(
            sum(runs_total - if(extra_type IN ('byes', 'legbyes'), coalesce(runs_extras, 0), 0)), 0
        )::BIGINT AS conceded,
        count(*) FILTER (lower(dismissal_kind) NOT IN (
            'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out',
            'retired not out'
        )) AS taken
    FROM balls
    WHERE bowler IS NOT NULL
    GROUP BY ALL
)
SELECT player_name, upper(match_type) AS format,
    count(*) AS innings,
    sum(legal)::BIGINT AS legal_balls,
    sum(conceded)::BIGINT AS runs_conceded,
    sum(taken)::BIGINT AS wickets,
    count(*) FILTER (taken >= 5) AS five_wicket_hauls,
    max(taken) AS best_wickets,
    first(conceded ORDER BY taken DESC, conceded) AS best_runs,
    coalesce(6 * runs_conceded / nullif(legal_balls, 0), 0) AS economy,
    legal_balls / nullif(wickets, 0) AS balls_per_wicket
FROM spells JOIN dw_match_info USING (match_id)
GROUP BY player_name, format
