-- uses: monthly_usage, monthly_history
WITH totals AS (
    SELECT utility, account, rfp_name, sum(u.prorated_use) AS reported_use,
           coalesce(sum(h.prorated_use), 0) AS clean_use
    FROM monthly_usage u LEFT JOIN monthly_history h USING (utility, account, attr) GROUP BY ALL
), asked AS (SELECT utility, account, count(rfp_name) AS n_submissions FROM submission_lookback GROUP BY ALL)
SELECT utility, account, rfp_name, n_submissions, reported_use, clean_use,
       CASE WHEN clean_use > 0 THEN reported_use / clean_use END AS inflation
FROM totals JOIN asked USING (utility, account)
