-- uses: usage_by_rfp, readable_dates
SELECT utility, path, row_no, submission_row, rfp_name, account, f.parsed AS from_date, t.parsed AS to_date, usage
FROM usage_by_rfp r JOIN readable_dates f ON f.raw_text = r.from_date JOIN readable_dates t ON t.raw_text = r.to_date
