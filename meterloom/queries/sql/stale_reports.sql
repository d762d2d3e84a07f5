-- uses: published_report_ledger, submissions_clean, keyed_reads
WITH newest AS (
    SELECT utility, rfp_name, path AS report_path, modified_at AS issued_at, not_back = 0 AS complete
    FROM published_report_ledger JOIN published_reports USING (path) WHERE quarter = 'Q2_2024'
    QUALIFY issue_no = max(issue_no) OVER (PARTITION BY utility, rfp_name)
), arrivals AS (
    SELECT utility, account, min(received_at) AS received_at
    FROM keyed_reads
    GROUP BY utility, account, raw_account, from_date, to_date, usage
)
SELECT newest.*, count(DISTINCT account) AS n_accounts,
       count(DISTINCT account) FILTER (received_at > issued_at) AS changed_accounts,
       max(received_at) AS last_news_at
FROM newest LEFT JOIN submissions_clean USING (utility, rfp_name) LEFT JOIN arrivals USING (utility, account)
GROUP BY ALL
