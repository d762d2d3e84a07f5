-- uses: account_status, annual_usage
WITH accounts AS (
    SELECT utility, broker, s.rfp_name, status, annual_use
    FROM account_status s JOIN first_submission USING (utility, account)
    LEFT JOIN annual_usage USING (utility, account)
)
SELECT ['utility_broker', 'utility', 'broker', 'all'][grouping(utility, broker) + 1] AS grain, utility, broker,
       count(*) AS n_accounts, count(*) FILTER (status = 'Not Back') AS not_back,
       count(DISTINCT (utility, rfp_name)) FILTER (rfp_name IS NOT NULL) AS n_rfps,
       coalesce(sum(annual_use), 0) AS annual_use
FROM accounts GROUP BY CUBE (utility, broker) HAVING count(*) > 0
