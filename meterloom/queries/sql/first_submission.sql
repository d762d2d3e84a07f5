-- uses: submission_lookback
SELECT utility, account, row_no, day_submitted, rfp_name, broker FROM submission_lookback
QUALIFY row_number() OVER (PARTITION BY utility, account ORDER BY row_no) = 1
