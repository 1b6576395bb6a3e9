-- Every stand between two falls of wicket.
WITH positions AS (
    SELECT match_id, inning_id, over_no, ball_in_over,
        count(dismissal_kind) > 0 AS falls,
        (1 + count(*) FILTER (falls) OVER (
            PARTITION BY match_id, inning_id ORDER BY over_no, ball_in_over
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ))::INT AS wicket_no
    FROM dw_match_innings
    WHERE over_no IS NOT NULL
    GROUP BY match_id, inning_id, over_no, ball_in_over
)
SELECT match_id, inning_id, wicket_no,
    least(min(batter), min(non_striker)) AS player_a,
    greatest(max(batter), max(non_striker)) AS player_b,
    coalesce(sum(runs_total), 0)::BIGINT AS runs,
    count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls,
    bool_or(falls) AS broken,
    (sum(runs) OVER (PARTITION BY match_id, inning_id ORDER BY wicket_no))::BIGINT AS score_at_end
FROM dw_match_innings JOIN positions USING (match_id, inning_id, over_no, ball_in_over)
GROUP BY match_id, inning_id, wicket_no
