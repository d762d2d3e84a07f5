-- uses: publish_decision, report_partitions
WITH sizes AS (
    SELECT utility, rfp_name,
           max(n_rows) FILTER (dataset = 'account_status') AS status_rows,
           max(n_rows) FILTER (dataset = 'usage_by_rfp') AS read_rows,
           max(n_rows) FILTER (dataset = 'cal_summary') AS cal_rows,
           max(n_accounts) FILTER (dataset = 'monthly_usage') AS tab_rows,
           max(n_rows) FILTER (dataset = 'ts_summary') AS ts_rows
    FROM report_partitions GROUP BY ALL
), totals AS (SELECT utility, rfp_name, sum(prorated_use) AS total_use FROM monthly_usage GROUP BY ALL)
SELECT utility, rfp_name, not_back, decision, report_path, coalesce(COLUMNS('_rows$|total_use'), 0)
FROM publish_decision LEFT JOIN sizes USING (utility, rfp_name) LEFT JOIN totals USING (utility, rfp_name)
