-- uses: monthly_history
SELECT utility, account, attr, prorated_use, read_days FROM monthly_history
