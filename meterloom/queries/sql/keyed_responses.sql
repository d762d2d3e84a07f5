-- uses: account_key
SELECT r.* EXCLUDE (account), k.account
FROM account_responses r
JOIN account_key k ON k.source = 'account_responses' AND k.utility = r.utility AND k.raw_account = r.account
