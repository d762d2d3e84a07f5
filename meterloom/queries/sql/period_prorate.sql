-- uses: period_daily_rate
WITH days AS (SELECT *, start_date + unnest(range(mtr_days))::INT AS day FROM period_daily_rate)
SELECT utility, path, row_no, submission_row, last_day(day) AS attr, account, rfp_name,
       month(day)::INT AS attr_month, count(*)::INT AS attr_days, count(*) * any_value(daily_use) AS prorated_use
FROM days GROUP BY ALL
