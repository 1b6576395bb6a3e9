-- The five highest wicket takers in women's ODIs.
SELECT bowler AS player_name, count(*) AS total_wickets
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE upper(match_type) = 'ODI' AND lower(gender) IN ('female', 'women')
    AND lower(dismissal_kind) NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    )
GROUP BY bowler
ORDER BY total_wickets DESC, player_name
LIMIT 5
