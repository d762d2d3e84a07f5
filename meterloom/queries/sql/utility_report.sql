-- uses: publish_decision, annual_usage
WITH totals AS (
    SELECT utility, account, count(*) AS months, sum(prorated_use) AS total_use,
           count(*) FILTER (attr_days_sum = day(attr)) AS full_months
    FROM monthly_usage GROUP BY ALL
)
SELECT account, s.rfp_name, status, description, reason, decision, report_path, coalesce(months, 0) AS months,
       coalesce(total_use, 0) AS total_use, coalesce(full_months, 0) AS full_months,
       coalesce(annual_use, 0) AS annual_use
FROM account_status s LEFT JOIN publish_decision USING (utility, rfp_name)
LEFT JOIN totals USING (utility, account) LEFT JOIN annual_usage USING (utility, account)
WHERE utility = 'VELMAR'
