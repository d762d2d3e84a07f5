-- uses: read_versions
SELECT utility, account, meter_no, start_date, end_date,
       arg_max(usage, delivery_no) AS usage, arg_max(file_date, delivery_no) AS file_date
FROM read_versions GROUP BY ALL
