-- The score of every staged innings, each ball counted once.
WITH balls AS (
    SELECT filename, inning_id, over_no, ball_in_over,
        coalesce(max(runs_total), 0) AS runs,
        count(dismissal_kind) > 0 AS wicket,
        bool_or(coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal
    FROM stg_match_innings
    WHERE over_no IS NOT NULL
    GROUP BY ALL
)
SELECT filename, inning_id,
    sum(runs)::BIGINT AS score,
    count(*) FILTER (wicket) AS wickets,
    count(*) FILTER (legal) AS legal_balls,
    max(over_no) AS last_over,
    last(ball_in_over ORDER BY over_no, ball_in_over) AS last_ball
FROM balls
GROUP BY filename, inning_id
