WITH spellings AS (
    SELECT utility, 'submissions' AS source, account AS raw_account,
           regexp_replace(account, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS t
    FROM submissions
    UNION ALL SELECT utility, 'usage_reads', account, account FROM usage_reads
    UNION ALL SELECT utility, 'account_responses', account, account FROM account_responses
), padded AS (
    SELECT *, repeat('0', greatest(acct_len - length(t), 0)) AS zeros
    FROM spellings JOIN utility_profiles USING (utility) WHERE raw_account IS NOT NULL
)
SELECT utility, source, raw_account,
       'E' || CASE WHEN t[1] IN ('+', '-') THEN t[1] || zeros || t[2:] ELSE zeros || t END AS account,
       count(*) AS n_rows
FROM padded GROUP BY ALL
