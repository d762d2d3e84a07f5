-- uses: submissions_clean, keyed_reads, keyed_responses
WITH counts AS (
    SELECT utility, account, count(*) FILTER (source = 's') AS n_submissions,
           count(DISTINCT path) FILTER (source = 'u') AS usage_files,
           count(DISTINCT path) FILTER (source = 'r') AS response_files, max(file_date) AS last_file_date
    FROM (
        SELECT utility, account, 'u' AS source, path, file_date FROM keyed_reads WHERE account IS NOT NULL
        UNION ALL SELECT utility, account, 'r', path, file_date FROM keyed_responses
        UNION ALL SELECT utility, account, 's', NULL, NULL FROM submissions_clean
    ) GROUP BY ALL
)
SELECT *, CASE WHEN n_submissions = 0 THEN 'unsolicited' WHEN usage_files > 0 THEN 'delivered'
               WHEN response_files > 0 THEN 'answered_only' ELSE 'silent' END AS state
FROM counts
