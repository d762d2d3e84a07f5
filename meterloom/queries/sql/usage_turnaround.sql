-- uses: submissions_clean, keyed_reads, keyed_responses
SELECT *, (usage_date - day_submitted)::INT AS wait_days
FROM (
    SELECT utility, row_no, account, day_submitted,
           (SELECT min(file_date) FROM keyed_responses f
            WHERE f.utility = s.utility AND f.account = s.account AND file_date >= day_submitted) AS response_date,
           (SELECT min(file_date) FROM keyed_reads f
            WHERE f.utility = s.utility AND f.account = s.account AND file_date >= day_submitted) AS usage_date
    FROM submissions_clean s WHERE day_submitted IS NOT NULL
)
