-- uses: keyed_reads, keyed_responses
SELECT r.utility, r.account, r.file_date AS response_date, min(u.file_date) AS usage_date,
       count(DISTINCT u.path) AS usage_files
FROM keyed_responses r LEFT JOIN keyed_reads u
    ON u.utility = r.utility AND u.account = r.account AND u.file_date BETWEEN r.file_date AND r.file_date + 7
GROUP BY ALL
