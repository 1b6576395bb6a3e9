-- The highest wicket takers of each event, ties kept.
SELECT event_name, bowler AS player_name, count(*) AS total_wickets
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE event_name IS NOT NULL AND lower(dismissal_kind) NOT IN (
    'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
)
GROUP BY event_name, bowler
QUALIFY total_wickets = max(total_wickets) OVER (PARTITION BY event_name)
ORDER BY event_name, player_name
