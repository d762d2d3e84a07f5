-- uses: account_key
SELECT r.* EXCLUDE (account), r.account AS raw_account, k.account,
       CASE WHEN isfinite(projected_usage) THEN projected_usage
            WHEN isfinite(total_usage) THEN total_usage END AS usage
FROM usage_reads r
LEFT JOIN account_key k ON k.source = 'usage_reads' AND k.utility = r.utility AND k.raw_account = r.account
