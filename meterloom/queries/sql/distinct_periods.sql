-- uses: usage_dedup, readable_dates
SELECT utility, path, row_no, account, f.parsed AS start_date, t.parsed - read_type AS end_date
FROM usage_dedup JOIN utility_profiles USING (utility)
JOIN readable_dates f ON f.raw_text = from_date JOIN readable_dates t ON t.raw_text = to_date
