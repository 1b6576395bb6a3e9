-- The score after every over and, in the second innings, the state of the chase.
WITH overs AS (
    SELECT match_id, inning_id, over_no,
        coalesce(sum(runs_total), 0)::BIGINT AS over_runs,
        count(dismissal_kind) AS fallen,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal
    FROM dw_match_innings
    WHERE over_no IS NOT NULL
    GROUP BY ALL
), chases AS (
    SELECT chase.match_id, chase.inning_id, chase.over_no,
        sum(setting.over_runs) AS to_beat,
        sum(if(setting.over_no <= chase.over_no, setting.over_runs, 0)) AS par
    FROM overs AS chase JOIN overs AS setting USING (match_id)
    WHERE chase.inning_id = 2 AND setting.inning_id = 1
    GROUP BY ALL
)
SELECT match_id, inning_id, over_no, over_runs,
    (sum(over_runs) OVER so_far)::BIGINT AS score,
    (sum(fallen) OVER so_far)::BIGINT AS wickets,
    coalesce(6 * score / nullif(sum(legal) OVER so_far, 0), 0) AS run_rate,
    (to_beat + 1 - score)::BIGINT AS runs_needed,
    (score - par)::BIGINT AS ahead_by
FROM overs LEFT JOIN chases USING (match_id, inning_id, over_no)
WINDOW so_far AS (PARTITION BY match_id, inning_id ORDER BY over_no)
