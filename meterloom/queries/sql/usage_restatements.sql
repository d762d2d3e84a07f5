-- uses: read_versions
SELECT utility, account, meter_no, start_date, end_date,
       count(DISTINCT usage) AS n_amounts, count(DISTINCT path) AS n_files,
       arg_min(usage, delivery_no) AS first_usage, arg_max(usage, delivery_no) AS last_usage,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM read_versions GROUP BY ALL HAVING n_amounts > 1
