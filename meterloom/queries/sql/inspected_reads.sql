-- uses: keyed_reads, readable_dates
SELECT utility, account, coalesce(meter_no, '') AS meter_no, f.parsed AS start_date,
       t.parsed - read_type AS end_date, usage, file_date, src_rank, path, row_no, received_at,
       CASE WHEN read_type IS NULL THEN 'unknown_utility'
            WHEN account IS NULL THEN 'no_account'
            WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date'
            WHEN end_date < start_date THEN 'no_days'
            WHEN usage IS NULL THEN 'no_usage'
            ELSE 'usable' END AS verdict
FROM keyed_reads LEFT JOIN utility_profiles USING (utility)
LEFT JOIN readable_dates f ON f.raw_text = from_date LEFT JOIN readable_dates t ON t.raw_text = to_date
