-- One row per ball, the greatest, with the copies and different versions it had.
WITH versions AS (
    SELECT *, count(*) AS repeats FROM dw_match_innings GROUP BY ALL
)
SELECT * EXCLUDE (repeats),
    (sum(repeats) OVER ball)::BIGINT AS copies,
    count(*) OVER ball AS versions
FROM versions
WINDOW ball AS (PARTITION BY match_id, inning_id, over_no, ball_in_over)
QUALIFY 1 = row_number() OVER (
    PARTITION BY match_id, inning_id, over_no, ball_in_over
    ORDER BY batting_team_id DESC, batter DESC, bowler DESC, non_striker DESC, runs_batter DESC,
        extra_type DESC, runs_extras DESC, runs_total DESC, dismissal_kind DESC, out_player DESC,
        is_powerplay DESC
)
