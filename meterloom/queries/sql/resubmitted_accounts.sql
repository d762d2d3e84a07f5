-- uses: submission_lookback
SELECT *, status_rfp IS DISTINCT FROM usage_rfp AS credit_differs
FROM (
    SELECT utility, account, count(*) AS n_submissions, count(DISTINCT rfp_name) AS n_rfps,
           count(DISTINCT broker) AS n_brokers, min(day_submitted) AS first_day, max(day_submitted) AS last_day,
           first(rfp_name ORDER BY row_no) AS status_rfp, min(rfp_name) AS usage_rfp
    FROM submission_lookback GROUP BY ALL HAVING count(*) > 1
)
