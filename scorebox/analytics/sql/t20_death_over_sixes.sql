-- The ten batters with the most sixes in overs 17 to 20 of T20 matches.
SELECT batter AS player_name, count(*) AS sixes
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE upper(match_type) = 'T20' AND over_no BETWEEN 17 AND 20 AND runs_batter = 6
GROUP BY batter
ORDER BY sixes DESC, player_name
LIMIT 10
