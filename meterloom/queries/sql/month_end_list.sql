-- uses: usage_dedup
WITH listed AS (
    SELECT r.*, generate_series(date_trunc('month', f.parsed), t.parsed + 1, INTERVAL 1 MONTH) AS months
    FROM usage_dedup r JOIN readable_dates f ON f.raw_text = from_date JOIN readable_dates t ON t.raw_text = to_date
)
SELECT utility, path, row_no, account,
       coalesce(array_to_string([last_day(m)::VARCHAR FOR m IN months], ','), '') AS month_ends,
       len(months)::INT AS n_months
FROM listed
