-- uses: submissions_clean
SELECT utility, rfp_name, account, min(min(row_no)) OVER rfp AS first_row, count(*) OVER rfp AS n_accounts
FROM submissions_clean WHERE rfp_name IS NOT NULL
GROUP BY utility, rfp_name, account WINDOW rfp AS (PARTITION BY utility, rfp_name)
