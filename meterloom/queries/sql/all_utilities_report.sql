-- uses: report_sizes
SELECT * FROM report_sizes WHERE utility IN (SELECT utility FROM utility_profiles WHERE in_all)
