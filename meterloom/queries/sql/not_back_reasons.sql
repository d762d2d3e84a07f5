-- uses: account_status
WITH tidy AS (
    SELECT utility, rfp_name, translate(regexp_replace(reason, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
                                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM account_status WHERE status = 'Not Back'
), counts AS (
    SELECT utility, coalesce(nullif(t, ''), '(none)') AS reason, count(*) AS n_accounts,
           count(DISTINCT rfp_name) AS n_rfps
    FROM tidy GROUP BY ALL
)
SELECT *, n_accounts / sum(n_accounts) OVER (PARTITION BY utility) AS share,
       rank() OVER (PARTITION BY utility ORDER BY n_accounts DESC) AS reason_rank
FROM counts
