-- uses: ts_summary
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY utility, path, row_no) AS copy_no FROM keyed_reads
), steps AS (
    SELECT utility, path, row_no, 1 AS copy_no, max(step) AS step, sum(use) AS reported, sum(full_use) AS complete
    FROM (
        SELECT utility, path, row_no, 1 AS step, NULL AS use, NULL AS full_use FROM usage_dedup
        UNION ALL SELECT utility, path, row_no, 2, NULL, NULL FROM usage_by_rfp
        UNION ALL SELECT utility, path, row_no, 3, NULL, NULL FROM period_daily_rate
        UNION ALL SELECT utility, path, row_no, 4, p.prorated_use, if(month_days IS NULL, NULL, p.prorated_use)
        FROM period_prorate p LEFT JOIN ts_summary USING (utility, account, attr)
    ) GROUP BY utility, path, row_no
)
SELECT utility,
       CASE WHEN acct_len IS NULL THEN 'unknown_utility' WHEN date_key IS NULL THEN 'outside_window'
            ELSE coalesce(['no_rfp', 'bad_date', 'no_days', 'prorated'][step], 'duplicate') END AS fate,
       count(*) AS n_rows, coalesce(sum(usage), 0) AS delivered_use, coalesce(sum(reported), 0) AS reported_use,
       coalesce(sum(complete), 0) AS complete_use
FROM copies LEFT JOIN utility_profiles USING (utility) LEFT JOIN file_date_window USING (utility, file_date)
LEFT JOIN steps USING (utility, path, row_no, copy_no)
GROUP BY ALL
