-- The ten best strike rates in T20 powerplays, among batters who faced ten balls there.
SELECT batter AS player_name,
    coalesce(sum(runs_batter), 0)::BIGINT AS powerplay_runs,
    count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS balls_faced,
    100 * powerplay_runs / balls_faced AS strike_rate
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE upper(match_type) = 'T20' AND is_powerplay = 1
GROUP BY batter
HAVING balls_faced >= 10
ORDER BY strike_rate DESC, player_name
LIMIT 10
