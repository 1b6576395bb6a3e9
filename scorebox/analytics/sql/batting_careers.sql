-- Each player's batting record per format, with dismissals at either end.
WITH balls AS (
    SELECT * FROM dw_match_innings
    QUALIFY 1 = row_number() OVER (
        PARTITION BY match_id, inning_id, over_no, ball_in_over
        ORDER BY batting_team_id DESC, batter DESC, bowler DESC, non_striker DESC,
            runs_batter DESC, extra_type DESC, runs_extras DESC, runs_total DESC,
            dismissal_kind DESC, out_player DESC
    )
), at_crease AS (
    SELECT *, unnest([batter, non_striker]) AS player_name, unnest([true, false]) AS on_strike
    FROM balls
), knocks AS (
    SELECT match_id, inning_id, player_name,
        coalesce(sum(runs_batter) FILTER (on_strike), 0)::BIGINT AS scored,
        count(*) FILTER (on_strike AND extra_type IS DISTINCT FROM 'wides') AS faced
    FROM at_crease
    WHERE player_name IS NOT NULL
    GROUP BY ALL
), exits AS (
    SELECT match_id, inning_id, out_player AS player_name,
        lower(first(
            dismissal_kind ORDER BY over_no DESC NULLS FIRST, ball_in_over DESC, dismissal_kind
        )) NOT IN ('retired hurt', 'retired not out') AS is_out
    FROM balls
    WHERE dismissal_kind IS NOT NULL
    GROUP BY ALL
)
SELECT player_name, upper(match_type) AS format,
    count(*) AS innings,
    count(*) FILTER (is_out) AS outs,
    sum(scored)::BIGINT AS runs,
    sum(faced)::BIGINT AS balls,
    max(scored) AS highest_score,
    count(*) FILTER (scored >= 100) AS hundreds,
    count(*) FILTER (scored BETWEEN 50 AND 99) AS fifties,
    count(*) FILTER (scored = 0 AND is_out) AS ducks,
    runs / nullif(outs, 0) AS average,
    coalesce(100 * runs / nullif(balls, 0), 0) AS strike_rate
FROM knocks
JOIN dw_match_info USING (match_id)
LEFT JOIN exits USING (match_id, inning_id, player_name)
GROUP BY player_name, format
