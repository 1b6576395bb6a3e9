-- Each team's network: all teams it is linked to by chains of shared players.
WITH RECURSIVE listed AS (
    SELECT DISTINCT player_id, team_id
    FROM (SELECT player_id, unnest(teams) AS team_id FROM dw_players) JOIN dw_teams USING (team_id)
), links AS (
    SELECT DISTINCT one.team_id AS here, other.team_id AS there
    FROM listed AS one JOIN listed AS other USING (player_id)
), reached AS (
    SELECT team_id, team_id AS here FROM dw_teams
    UNION
    SELECT team_id, there FROM reached JOIN links USING (here)
), members AS (
    SELECT team_id, min(here) AS network_id FROM reached GROUP BY team_id
), sizes AS (
    SELECT network_id,
        count(DISTINCT team_id) AS network_teams,
        count(DISTINCT player_id) AS network_players
    FROM members LEFT JOIN listed USING (team_id)
    GROUP BY network_id
)
SELECT team_id, network_id, network_teams, network_players
FROM members JOIN sizes USING (network_id)
