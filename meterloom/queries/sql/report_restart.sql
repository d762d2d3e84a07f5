-- uses: all_utilities_report
SELECT utility, rfp_name, report_path, status_rows, read_rows, ts_rows, 1::BIGINT AS notifications
FROM all_utilities_report WHERE decision = 'publish'
