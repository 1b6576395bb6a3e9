-- How often the toss winner wins, per format and decision, at each venue and overall.
WITH scoped AS (
    SELECT unnest(['venue', 'all']) AS scope, upper(match_type) AS format, toss_decision,
        unnest([venue, NULL]) AS venue, match_winner_id, toss_winner_id
    FROM dw_match_info
    WHERE match_type IS NOT NULL AND toss_decision IS NOT NULL
)
SELECT scope, format, toss_decision, venue,
    count(*) AS matches,
    count(match_winner_id) AS decided,
    count(*) FILTER (match_winner_id = toss_winner_id) AS toss_winner_wins,
    toss_winner_wins / nullif(decided, 0) AS win_share
FROM scoped
GROUP BY scope, format, toss_decision, venue
