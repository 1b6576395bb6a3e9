-- Players with international centuries in two formats or more.
WITH hundreds AS (
    SELECT batter AS player_name, upper(match_type) AS format, sum(runs_batter) AS runs
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
    WHERE lower(event_type) = 'international' AND format IN ('TEST', 'ODI', 'T20')
        AND batter IS NOT NULL
    GROUP BY match_id, inning_id, batter, format
    HAVING runs >= 100
)
SELECT player_name,
    count(*) FILTER (format = 'TEST') AS test_centuries,
    count(*) FILTER (format = 'ODI') AS odi_centuries,
    count(*) FILTER (format = 'T20') AS t20_centuries,
    count(DISTINCT format) = 3 AS all_formats,
    max(runs)::BIGINT AS highest_score
FROM hundreds
GROUP BY player_name
HAVING count(DISTINCT format) >= 2
