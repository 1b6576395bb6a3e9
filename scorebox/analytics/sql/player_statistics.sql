-- Batting and bowling figures per player, format, gender and format type.
WITH balls AS (
    SELECT *, match_type AS format, event_type AS format_type
    FROM dw_match_innings JOIN dw_match_info USING (match_id)
), batting AS (
    SELECT batter AS player_name, format, gender, format_type,
        sum(runs_batter) AS runs,
        count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS faced,
        count(*) FILTER (out_player = batter) AS outs
    FROM balls
    GROUP BY ALL
), bowling AS (
    SELECT bowler AS player_name, format, gender, format_type,
        sum(runs_total - if(extra_type IN ('byes', 'legbyes'), coalesce(runs_extras, 0), 0))
            AS conceded,
        count(*) FILTER (coalesce(extra_type, '') NOT IN ('wides', 'noballs')) AS legal,
        count(*) FILTER (lower(dismissal_kind) NOT IN (
            'run out', 'retired hurt', 'retired out', 'obstructing the field', 'timed out'
        )) AS wickets
    FROM balls
    GROUP BY ALL
)
SELECT player_name, format, gender, format_type,
    coalesce(runs, 0)::BIGINT AS total_runs,
    coalesce(wickets, 0) AS total_wickets,
    coalesce(runs / nullif(outs, 0), 0) AS batting_average,
    coalesce(conceded / nullif(wickets, 0), 0) AS bowling_average,
    coalesce(100 * runs / nullif(faced, 0), 0) AS batting_strike_rate,
    coalesce(6 * conceded / nullif(legal, 0), 0) AS bowling_strike_rate
FROM batting FULL JOIN bowling USING (player_name, format, gender, format_type)
