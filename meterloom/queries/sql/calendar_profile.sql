-- uses: monthly_usage
WITH pooled AS (
    SELECT utility, account, month(attr)::INT AS attr_month, min(rfp_name) AS rfp_name,
           sum(attr_days_sum)::BIGINT AS attr_days_sum, sum(prorated_use) / sum(attr_days_sum) AS daily_use
    FROM monthly_usage GROUP BY ALL
)
SELECT *, daily_use * [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][attr_month] AS typical_use FROM pooled
