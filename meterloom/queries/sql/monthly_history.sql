-- uses: history_days
SELECT utility, account, last_day(day) AS attr, sum(daily_use) AS prorated_use, count(*) AS read_days,
       count(DISTINCT day)::INT AS covered_days, day(last_day(day))::INT AS month_days
FROM history_days GROUP BY ALL
