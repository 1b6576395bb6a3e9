-- After each innings, a batter's career runs and form over their last ten.
WITH knocks AS (
    SELECT batter AS player_name, match_id, inning_id, match_date,
        coalesce(sum(runs_batter), 0)::BIGINT AS runs,
        count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls,
        least(count(*) FILTER (out_player = batter), 1) AS outs
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE batter IS NOT NULL AND match_date IS NOT NULL
    GROUP BY ALL
)
SELECT player_name, match_id, inning_id,
    row_number() OVER career AS innings_no,
    runs,
    (sum(runs) OVER career)::BIGINT AS career_runs,
    coalesce(sum(runs) OVER recent / nullif(sum(outs) OVER recent, 0), 0) AS form_average,
    coalesce(100 * sum(runs) OVER recent / nullif(sum(balls) OVER recent, 0), 0) AS form_strike_rate
FROM knocks
WINDOW career AS (PARTITION BY player_name ORDER BY match_date, match_id, inning_id),
    recent AS (PARTITION BY player_name ORDER BY match_date, match_id, inning_id ROWS 9 PRECEDING)
