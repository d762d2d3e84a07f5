-- uses: rfp_active_months
WITH lines AS (
    SELECT *, row_number() OVER (PARTITION BY utility, rfp_name ORDER BY account) AS sheet_row
    FROM (SELECT DISTINCT utility, rfp_name, account FROM monthly_usage)
)
SELECT utility, rfp_name, account, attr, sheet_row, month_col, prorated_use
FROM lines JOIN rfp_active_months USING (utility, rfp_name)
LEFT JOIN monthly_usage USING (utility, rfp_name, account, attr)
