-- uses: usage_history
SELECT utility, account, start_date, usage / (end_date - start_date + 1) AS daily_use,
       start_date + unnest(range(end_date - start_date + 1))::INT AS day
FROM usage_history
