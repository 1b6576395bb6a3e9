-- The five highest run scorers in women's ODIs.
SELECT batter AS player_name, coalesce(sum(runs_batter), 0)::BIGINT AS total_runs
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE upper(match_type) = 'ODI' AND lower(gender) IN ('female', 'women')
GROUP BY batter
ORDER BY total_runs DESC, player_name
LIMIT 5
