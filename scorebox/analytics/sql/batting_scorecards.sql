-- Everyone who came to the crease: position, figures and how they got out.
WITH balls AS (
    SELECT *, rank() OVER (PARTITION BY match_id, inning_id ORDER BY over_no, ball_in_over) AS turn
    FROM dw_match_innings
), entrances AS (
    SELECT match_id, inning_id, player_name, min(entrance) AS entrance
    FROM (
        SELECT match_id, inning_id, batter AS player_name, 2 * turn AS entrance FROM balls
        UNION ALL
        SELECT match_id, inning_id, non_striker, 2 * turn + 1 FROM balls
    )
    WHERE player_name IS NOT NULL
    GROUP BY ALL
), figures AS (
    SELECT match_id, inning_id, batter AS player_name,
        sum(runs_batter)::BIGINT AS runs,
        count(*) FILTER (extra_type IS DISTINCT FROM 'wides') AS faced,
        count(*) FILTER (runs_batter = 4) AS fours,
        count(*) FILTER (runs_batter = 6) AS sixes
    FROM balls
    GROUP BY ALL
), exits AS (
    SELECT match_id, inning_id, out_player AS player_name,
        first(dismissal_kind ORDER BY turn DESC, dismissal_kind) AS how_out
    FROM balls
    WHERE dismissal_kind IS NOT NULL
    GROUP BY ALL
)
SELECT match_id, inning_id, player_name,
    (row_number() OVER (PARTITION BY match_id, inning_id ORDER BY entrance, player_name))::INT
        AS batting_position,
    coalesce(runs, 0) AS runs,
    coalesce(faced, 0) AS balls,
    coalesce(fours, 0) AS fours,
    coalesce(sixes, 0) AS sixes,
    how_out
FROM entrances
LEFT JOIN figures USING (match_id, inning_id, player_name)
LEFT JOIN exits USING (match_id, inning_id, player_name)
