-- uses: account_key, readable_dates
WITH tidy AS (
    SELECT s.utility, row_no, k.account, d.parsed AS day_submitted,
           regexp_replace(regexp_replace(rfp_name, '[#,@/?:;]', ' ', 'g'),
                          '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS rfp_name,
           regexp_replace(broker, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS broker
    FROM submissions s
    JOIN account_key k ON k.source = 'submissions' AND k.utility = s.utility AND k.raw_account = s.account
    LEFT JOIN readable_dates d ON d.raw_text = s.day_submitted
)
SELECT utility, row_no, account,
       last_value(day_submitted IGNORE NULLS) OVER above AS day_submitted,
       last_value(rfp_name IGNORE NULLS) OVER above AS rfp_name,
       last_value(broker IGNORE NULLS) OVER above AS broker
FROM tidy WINDOW above AS (PARTITION BY utility ORDER BY row_no)
