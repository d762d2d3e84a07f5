-- uses: history_days
SELECT utility, day AS load_date, count(*) AS n_reads, count(DISTINCT account) AS n_accounts,
       sum(daily_use) AS daily_use
FROM history_days GROUP BY ALL
