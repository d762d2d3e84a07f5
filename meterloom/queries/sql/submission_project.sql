SELECT utility, row_no, account, day_submitted, rfp_name, broker FROM submissions WHERE account IS NOT NULL
