-- uses: monthly_history
WITH months AS (SELECT *, covered_days = month_days AS is_full FROM monthly_history), paired AS (
    SELECT m.*, e AS earlier, date_diff('month', e.attr, m.attr) AS ago
    FROM months m JOIN months e USING (utility, account) WHERE ago BETWEEN 0 AND 12
)
SELECT utility, account, attr, prorated_use,
       sum(earlier.prorated_use) FILTER (ago < 12) AS trailing_use,
       sum(earlier.covered_days) FILTER (ago < 12)::BIGINT AS trailing_days,
       count(*) FILTER (ago < 12 AND earlier.is_full) = 12 AS full_year,
       max(earlier.prorated_use) FILTER (ago = 12) AS prior_use,
       max(prorated_use / nullif(earlier.prorated_use, 0))
           FILTER (ago = 12 AND is_full AND earlier.is_full AND earlier.prorated_use > 0) AS yoy_ratio
FROM paired GROUP BY ALL
