-- uses: monthly_history
WITH points AS (
    SELECT utility, account, prorated_use / month_days AS daily,
           year(attr) - avg(year(attr)) OVER (PARTITION BY utility, account, month(attr)) AS x
    FROM monthly_history WHERE covered_days = month_days
)
SELECT utility, account, count(*) AS n_months, avg(daily) AS mean_daily,
       CASE WHEN avg(daily) > 0 THEN 1 + sum(x * daily) / sum(x * x) / avg(daily) END AS growth_factor
FROM points GROUP BY ALL HAVING sum(x * x) > 0
