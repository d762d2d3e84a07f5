-- uses: account_status
SELECT utility, rfp_name, account, row_no, status,
       row_number() OVER (PARTITION BY utility, rfp_name ORDER BY row_no) AS sheet_row
FROM account_status WHERE rfp_name IS NOT NULL
