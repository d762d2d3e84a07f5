-- uses: usage_dedup, submission_lookback
SELECT utility, path, r.row_no, s.row_no AS submission_row, account, from_date, to_date, usage, ldc,
       meter_no, rate_class, remark, rfp_name, broker
FROM usage_dedup r JOIN submission_lookback s USING (utility, account) WHERE rfp_name IS NOT NULL
