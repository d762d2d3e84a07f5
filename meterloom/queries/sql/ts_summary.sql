-- uses: monthly_usage
SELECT utility, account, attr, rfp_name, attr_days_sum, day(attr)::INT AS month_days, prorated_use
FROM monthly_usage WHERE attr_days_sum = day(attr)
