-- uses: period_prorate
SELECT utility, account, attr, min(rfp_name) AS rfp_name, sum(attr_days)::BIGINT AS attr_days_sum,
       coalesce(sum(prorated_use), 0) AS prorated_use
FROM period_prorate GROUP BY ALL
