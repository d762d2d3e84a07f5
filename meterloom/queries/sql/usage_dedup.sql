-- uses: keyed_reads, file_date_window
SELECT utility, path, row_no, src_rank, file_date, account, from_date, to_date, usage,
       coalesce(ldc, ldc_code::VARCHAR) AS ldc, meter_no, rate_class, remark
FROM keyed_reads JOIN file_date_window USING (utility, file_date) JOIN utility_profiles USING (utility)
QUALIFY row_number() OVER (
    PARTITION BY utility, raw_account, from_date, to_date, usage ORDER BY src_rank, file_date, path, row_no
) = 1
