-- uses: scan_latest_snapshot, submission_lookback
WITH padded AS (
    SELECT *, account AS t, repeat('0', greatest(acct_len - length(account), 0)) AS zeros
    FROM scan_latest_snapshot JOIN utility_profiles USING (utility) WHERE file_ok AND capacity_tag IS NOT NULL
), tags AS (
    SELECT utility, 'E' || if(t[1] IN ('+', '-'), t[1] || zeros || t[2:], zeros || t) AS account,
           first(capacity_tag ORDER BY date_key DESC NULLS LAST, line_no DESC) AS tag
    FROM padded GROUP BY 1, 2
)
SELECT utility, rfp_name, count(*) AS n_accounts, count(*) - count(tag) AS untagged,
       coalesce(sum(tag), 0) AS capacity_total
FROM (SELECT DISTINCT utility, rfp_name, account FROM submission_lookback WHERE rfp_name IS NOT NULL)
LEFT JOIN tags USING (utility, account) GROUP BY ALL
