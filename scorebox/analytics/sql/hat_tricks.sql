-- Every longest run of three or more wickets with a bowler's successive balls.
WITH balls AS (
    SELECT match_id, inning_id, bowler, over_no, ball_in_over,
        bool_or(lower(dismissal_kind) NOT IN (
            'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
        )) AS struck,
        row_number() OVER (PARTITION BY match_id, inning_id, bowler ORDER BY over_no, ball_in_over)
            AS ball_no
    FROM dw_match_innings
    WHERE bowler IS NOT NULL AND over_no IS NOT NULL
    GROUP BY match_id, inning_id, bowler, over_no, ball_in_over
), strikes AS (
    SELECT *,
        ball_no - row_number() OVER (PARTITION BY match_id, inning_id, bowler ORDER BY ball_no)
            AS run
    FROM balls
    WHERE struck
)
SELECT match_id, inning_id, bowler,
    arg_min(over_no, ball_no) AS over_no,
    arg_min(ball_in_over, ball_no) AS ball_in_over,
    count(*)::INT AS wickets
FROM strikes
GROUP BY match_id, inning_id, bowler, run
HAVING count(*) >= 3
