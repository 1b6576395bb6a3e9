-- Scoring by format, gender and season, with subtotals and a grand total.
WITH balls AS (
    SELECT *, upper(match_type) AS format
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
)
SELECT (3 - grouping(format) - grouping(gender) - grouping(season))::INT AS level,
    format, gender, season,
    count(DISTINCT match_id) AS matches,
    count(DISTINCT batter) AS batters,
    count(*) AS deliveries,
    coalesce(sum(runs_total), 0)::BIGINT AS runs,
    count(*) FILTER (runs_batter = 6) AS sixes,
    count(dismissal_kind) AS wickets,
    coalesce(
        6 * sum(runs_total)
            / nullif(count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')), 0),
        0
    ) AS run_rate
FROM balls
GROUP BY ROLLUP (format, gender, season)
