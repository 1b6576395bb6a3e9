-- Deliveries per value of the powerplay flag.
SELECT is_powerplay, count(*) AS delivery_count
FROM dw_match_innings
GROUP BY ALL
ORDER BY is_powerplay
