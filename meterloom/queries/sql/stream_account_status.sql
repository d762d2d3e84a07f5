-- uses: account_status
SELECT utility, account, rfp_name, status, description, reason FROM account_status
