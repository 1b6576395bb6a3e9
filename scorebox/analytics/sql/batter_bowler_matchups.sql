-- Every batter's record against every bowler they have faced.
SELECT batter, bowler,
    count(DISTINCT match_id) AS matches,
    count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls,
    coalesce(sum(runs_batter), 0)::BIGINT AS runs,
    count(*) FILTER (extra_type IS DISTINCT FROM 'wides' AND runs_batter = 0) AS dot_balls,
    count(*) FILTER (out_player = batter AND lower(dismissal_kind) NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    )) AS dismissals,
    coalesce(100 * runs / nullif(balls, 0), 0) AS strike_rate
FROM dw_match_innings
WHERE batter IS NOT NULL AND bowler IS NOT NULL
GROUP BY batter, bowler
