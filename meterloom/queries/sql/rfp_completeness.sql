-- uses: rfp_list, account_status, usage_by_rfp
WITH accounts AS (
    SELECT utility, rfp_name, count(*) AS n, count(*) FILTER (status = 'Not Back') AS missing
    FROM account_status GROUP BY ALL
), reads AS (SELECT utility, rfp_name, count(*) AS n FROM usage_by_rfp GROUP BY ALL)
SELECT utility, rfp_name, rfp_no, coalesce(accounts.n, 0) AS n_accounts, coalesce(missing, 0) AS not_back,
       coalesce(reads.n, 0) AS joined_reads
FROM rfp_list LEFT JOIN accounts USING (utility, rfp_name) LEFT JOIN reads USING (utility, rfp_name)
