-- uses: account_key
SELECT utility, account, sum(n_rows)::BIGINT AS approx_rows, (sum(sum(n_rows)) OVER ())::BIGINT AS total_rows
FROM account_key WHERE source = 'usage_reads' GROUP BY utility, account QUALIFY 500 * approx_rows >= total_rows
