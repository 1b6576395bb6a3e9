-- One row per staged delivery and rule that it breaks.
WITH checked AS (
    SELECT filename, inning_id, over_no, ball_in_over,
        over_no IS NULL OR batting_team IS NULL OR batter IS NULL OR bowler IS NULL
            OR non_striker IS NULL OR runs_batter IS NULL OR runs_extras IS NULL
            OR runs_total IS NULL AS missing_value,
        runs_total <> runs_batter::BIGINT + runs_extras AS runs_mismatch,
        (runs_extras > 0 AND extra_type IS NULL) OR (runs_extras = 0 AND extra_type IS NOT NULL)
            AS extras_mismatch,
        batter = non_striker AS same_batter,
        (dismissal_kind IS NULL) <> (out_player IS NULL) AS half_dismissal,
        out_player IS NOT NULL AND out_player IS DISTINCT FROM batter
            AND out_player IS DISTINCT FROM non_striker AS wrong_player_out
    FROM stg_match_innings
)
SELECT filename, inning_id, over_no, ball_in_over, rule
FROM checked UNPIVOT (broken FOR rule IN (
    missing_value, runs_mismatch, extras_mismatch, same_batter, half_dismissal, wrong_player_out
))
WHERE broken
