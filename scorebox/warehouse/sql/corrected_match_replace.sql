-- Each match's deliveries and runs before and after re-sent files replace the stored ones.
WITH usable AS (
    SELECT DISTINCT * EXCLUDE (powerplays_start_over, powerplays_end_over)
    FROM stg_match_innings
    WHERE batting_team IN (SELECT team_name FROM dw_teams)
), resent AS (
    SELECT filename, count(*) AS deliveries, coalesce(sum(runs_total), 0)::BIGINT AS runs
    FROM usable
    GROUP BY filename
), stored AS (
    SELECT match_id, count(*) AS deliveries, sum(runs_total)::BIGINT AS runs
    FROM dw_match_innings
    GROUP BY match_id
)
SELECT match_id,
    resent.deliveries IS NOT NULL AS replaced,
    coalesce(stored.deliveries, 0) AS old_deliveries,
    coalesce(stored.runs, 0) AS old_runs,
    coalesce(resent.deliveries, stored.deliveries, 0) AS new_deliveries,
    coalesce(resent.runs, stored.runs, 0) AS new_runs
FROM dw_match_info LEFT JOIN stored USING (match_id) LEFT JOIN resent USING (filename)
