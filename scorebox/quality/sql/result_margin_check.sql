-- Two-innings matches whose recorded margin is not the one their deliveries give.
SELECT match_id, margin,
    coalesce(sum(runs_total) FILTER (inning_id = 1), 0)::BIGINT AS first_runs,
    coalesce(sum(runs_total) FILTER (inning_id = 2), 0)::BIGINT AS second_runs,
    try_cast(split_part(margin, ' ', 1) AS BIGINT) AS recorded,
    CASE split_part(margin, ' ', 2)
        WHEN 'runs' THEN first_runs - second_runs
        ELSE 10 - count(dismissal_kind) FILTER (inning_id = 2)
    END AS computed
FROM dw_match_innings JOIN dw_match_info USING (match_id)
WHERE regexp_full_match(margin, '[0-9]{1,9} (runs|wickets)')
GROUP BY match_id, margin
HAVING list(DISTINCT inning_id ORDER BY inning_id) = [1, 2] AND recorded <> computed
