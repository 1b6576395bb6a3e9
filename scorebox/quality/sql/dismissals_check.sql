-- Deliveries per kind of dismissal.
SELECT dismissal_kind, count(*) AS wicket_count
FROM dw_match_innings
WHERE dismissal_kind IS NOT NULL
GROUP BY ALL
ORDER BY wicket_count DESC, dismissal_kind
