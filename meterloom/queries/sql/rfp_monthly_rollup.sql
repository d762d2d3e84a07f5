-- uses: ts_summary
SELECT utility, rfp_name, attr, sum(prorated_use) AS prorated_use, count(*) AS attr_count, count(*) AS acct_count
FROM ts_summary GROUP BY ALL
