-- uses: account_status, usage_by_rfp, cal_summary, ts_summary
SELECT utility, 'Q2_2024' AS quarter, rfp_name, dataset, count(*) AS n_rows, count(DISTINCT account) AS n_accounts
FROM (
    SELECT utility, rfp_name, account, 'account_status' AS dataset FROM account_status
    UNION ALL SELECT utility, rfp_name, account, 'usage_by_rfp' FROM usage_by_rfp
    UNION ALL SELECT utility, rfp_name, account, 'cal_summary' FROM cal_summary
    UNION ALL SELECT utility, rfp_name, account, 'monthly_usage' FROM monthly_usage
    UNION ALL SELECT utility, rfp_name, account, 'ts_summary' FROM ts_summary
) WHERE rfp_name IS NOT NULL GROUP BY ALL
