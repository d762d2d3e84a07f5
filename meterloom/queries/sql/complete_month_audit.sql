-- uses: monthly_history
SELECT utility, attr, count(*) AS n_accounts,
       count(*) FILTER (covered AND passes) AS sound, count(*) FILTER (covered AND NOT passes) AS overlapped,
       count(*) FILTER (passes AND NOT covered) AS hidden_gap,
       count(*) FILTER (NOT covered AND NOT passes) AS incomplete,
       coalesce(sum(prorated_use) FILTER (covered AND NOT passes), 0) AS overlapped_use
FROM (SELECT *, covered_days = month_days AS covered, read_days = month_days AS passes FROM monthly_history)
GROUP BY ALL
