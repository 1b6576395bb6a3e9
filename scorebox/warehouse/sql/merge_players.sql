-- The player table after a merge. Leaves out player_id: the merge chooses the new keys.
WITH staged AS (
    SELECT player_name, list(team_id) AS staged_teams
    FROM stg_players JOIN dw_teams USING (team_name)
    WHERE player_name IS NOT NULL
    GROUP BY player_name
)
SELECT player_name, player_id AS stored_id,
    list_sort(list_distinct(coalesce(teams, []) || coalesce(staged_teams, []))) AS teams,
    CASE
        WHEN player_id IS NULL THEN 'inserted'
        WHEN staged_teams IS NULL THEN 'kept'
        ELSE 'updated'
    END AS action
FROM dw_players FULL JOIN staged USING (player_name)
