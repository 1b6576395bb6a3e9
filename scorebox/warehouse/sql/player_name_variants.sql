-- Pairs of team-mates whose names, without spaces or case, are at most one edit apart.
WITH names AS (
    SELECT DISTINCT player_name, lower(replace(player_name, ' ', '')) AS plain,
        unnest(teams) AS team_id
    FROM dw_players
), pairs AS (
    SELECT one.player_name AS name_a, other.player_name AS name_b,
        one.plain AS a, other.plain AS b, count(*) AS shared_teams
    FROM names AS one JOIN names AS other USING (team_id)
    WHERE one.player_name < other.player_name AND abs(length(one.plain) - length(other.plain)) <= 1
    GROUP BY ALL
)
SELECT name_a, name_b, (a <> b)::INT AS distance, shared_teams
FROM pairs
-- The built-in edit distance counts bytes, so try each kind of edit at each code point.
WHERE a = b OR list_bool_or(list_transform(
    range(greatest(length(a), length(b))),
    lambda n: left(a, n) = left(b, n) AND (
        a[n + 2:] = b[n + 2:] OR a[n + 1:] = b[n + 2:] OR a[n + 2:] = b[n + 1:]
    )
))
