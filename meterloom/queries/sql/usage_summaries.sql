-- uses: calendar_profile, ts_summary
SELECT 'cal' AS summary, utility, account, printf('%02d', attr_month) AS period, rfp_name, attr_days_sum,
       typical_use AS amount
FROM calendar_profile
UNION ALL SELECT 'tab', utility, account, attr::VARCHAR, rfp_name, attr_days_sum, prorated_use FROM monthly_usage
UNION ALL SELECT 'ts', utility, account, attr::VARCHAR, rfp_name, attr_days_sum, prorated_use FROM ts_summary
