-- International centuries per player, match type and gender.
WITH hundreds AS (
    SELECT batter AS player_name, match_type, gender
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE lower(event_type) = 'international' AND upper(match_type) IN ('TEST', 'ODI', 'T20')
    GROUP BY match_id, inning_id, batter, match_type, gender
    HAVING sum(runs_batter) >= 100
)
SELECT player_name, match_type, gender, count(*) AS centuries
FROM hundreds
GROUP BY ALL
ORDER BY centuries DESC, player_name NULLS FIRST, match_type, gender NULLS FIRST
