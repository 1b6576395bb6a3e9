-- How often each filename was loaded, and in how many different texts.
SELECT filename, count(*) AS record_count, count(DISTINCT content) AS versions
FROM landing_files
WHERE try(json_type(content)) = 'OBJECT'
GROUP BY filename
ORDER BY filename
