-- uses: distinct_periods
WITH days AS (SELECT *, start_date + unnest(range(end_date - start_date + 1))::INT AS day FROM distinct_periods)
SELECT utility, path, row_no, account, last_day(day) AS attr, min(day) AS first_day, max(day) AS last_day
FROM days GROUP BY ALL
