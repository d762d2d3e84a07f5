-- uses: monthly_usage
SELECT utility, account, attr, attr_days_sum, day(attr)::INT AS month_days,
       if(month(attr) = 2, 28, day(attr))::INT AS standard_days
FROM monthly_usage
