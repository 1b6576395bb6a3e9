-- The most awarded players of each format, with their figures in those matches.
WITH awarded AS (
    SELECT match_id, upper(match_type) AS format, player_name
    FROM dw_match_info JOIN dw_players ON pom_id = player_id
    WHERE match_type IS NOT NULL AND player_name IS NOT NULL
)
SELECT format, player_name,
    count(DISTINCT match_id) AS awards,
    (rank() OVER (PARTITION BY format ORDER BY awards DESC))::INT AS award_rank,
    coalesce(sum(runs_batter) FILTER (batter = player_name), 0)::BIGINT AS runs,
    count(*) FILTER (bowler = player_name AND lower(dismissal_kind) NOT IN (
        'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
    )) AS wickets
FROM awarded LEFT JOIN dw_match_innings USING (match_id)
GROUP BY format, player_name
QUALIFY award_rank <= 10
