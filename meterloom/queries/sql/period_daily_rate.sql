-- uses: usage_by_rfp
SELECT utility, path, row_no, submission_row, account, rfp_name, usage,
       f.parsed AS start_date, t.parsed - read_type AS end_date,
       (end_date - start_date + 1)::INT AS mtr_days, usage / nullif(mtr_days, 0) AS daily_use
FROM usage_by_rfp JOIN utility_profiles USING (utility)
JOIN readable_dates f ON f.raw_text = from_date JOIN readable_dates t ON t.raw_text = to_date
