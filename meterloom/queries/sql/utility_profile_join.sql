WITH all_rows AS (
    SELECT utility, 'submissions' AS source FROM submissions
    UNION ALL SELECT utility, 'usage_reads' FROM usage_reads
    UNION ALL SELECT utility, 'account_responses' FROM account_responses
)
SELECT utility, source, count(*) AS n_rows, acct_len, ldc_code, read_type
FROM all_rows LEFT JOIN utility_profiles USING (utility) GROUP BY ALL
