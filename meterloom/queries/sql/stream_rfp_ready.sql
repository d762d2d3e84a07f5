-- uses: first_submission, keyed_reads
WITH arrivals AS (
    SELECT utility, account, min(received_at) AS back_at
    FROM keyed_reads JOIN latest_submission USING (utility) WHERE file_date >= latest_day - 60 GROUP BY ALL
)
SELECT utility, rfp_name, count(*) AS n_accounts, count(back_at) AS n_back, min(back_at) AS first_data_at,
       CASE WHEN count(back_at) = count(*) THEN max(back_at) END AS complete_at
FROM first_submission LEFT JOIN arrivals USING (utility, account) WHERE rfp_name IS NOT NULL GROUP BY ALL
