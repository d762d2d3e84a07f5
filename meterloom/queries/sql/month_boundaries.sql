-- uses: distinct_periods
SELECT utility, start_date, count(*) AS n_reads,
       date_trunc('month', start_date)::DATE - 1 AS previous_month_end, last_day(start_date) AS month_end
FROM distinct_periods GROUP BY ALL
