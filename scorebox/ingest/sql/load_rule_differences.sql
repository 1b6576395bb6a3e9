-- Per document, on how many balls the batch and incremental rules disagree.
WITH documents AS MATERIALIZED (
    SELECT *, row_number() OVER () AS document_no
    FROM landing_files
    WHERE try(json_type(content)) = 'OBJECT'
), innings AS (
    SELECT document_no, json_value(content, '$.info.match_type')->>'$' AS match_type,
        unnest(content->'$.innings[*]') AS body
    FROM documents
), overs AS (
    SELECT * EXCLUDE (body), body->'$.powerplays[0]' AS stated, unnest(body->'$.overs[*]') AS body
    FROM innings
), balls AS (
    SELECT * EXCLUDE (body), try_cast(body->>'$.over' AS INT) + 1 AS over_no,
        unnest(body->'$.deliveries[*]') AS ball
    FROM overs
), readings AS (
    SELECT document_no,
        list_filter(
            ['wides', 'noballs', 'byes', 'legbyes', 'penalty'],
            lambda kind: try_cast(ball->'$.extras'->>kind AS DOUBLE) IS NOT NULL
        )[1] AS batch_extra,
        list_min(json_keys(ball, '$.extras')) AS incremental_extra,
        (over_no
            BETWEEN coalesce(ceil(try_cast(ball->>'$.powerplay_start' AS DOUBLE)), start_over, 1)
            AND coalesce(ceil(try_cast(ball->>'$.powerplay_end' AS DOUBLE)), end_over, 0)
        ) IS TRUE AS batch_flag,
        (over_no
            BETWEEN coalesce(ceil(try_cast(stated->>'$.from' AS DOUBLE)), start_over)
            AND coalesce(ceil(try_cast(stated->>'$.to' AS DOUBLE)), end_over)
        ) IS TRUE AS incremental_flag
    FROM balls LEFT JOIN default_powerplays USING (match_type)
), tallies AS (
    SELECT document_no,
        count(*) AS balls,
        count(*) FILTER (batch_extra IS DISTINCT FROM incremental_extra) AS extras,
        count(*) FILTER (batch_flag <> incremental_flag) AS flags
    FROM readings
    GROUP BY document_no
)
SELECT filename,
    coalesce(balls, 0) AS deliveries,
    coalesce(extras, 0) AS extra_type_diffs,
    coalesce(flags, 0) AS powerplay_diffs,
    (try_cast(content->>'$.info.outcome.by.runs' AS BIGINT) IS NULL)
        = (try_cast(content->>'$.info.outcome.by.wickets' AS BIGINT) IS NULL) AS margin_differs
FROM documents LEFT JOIN tallies USING (document_no)
