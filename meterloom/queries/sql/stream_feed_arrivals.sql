WITH arrivals AS (
    SELECT utility, '867' AS feed, file_date, path, received_at FROM usage_reads
    UNION ALL SELECT utility, '814', file_date, path, received_at FROM account_responses
)
SELECT utility, feed, file_date, count(*) AS n_rows, count(DISTINCT path) AS n_files,
       count(*) FILTER (delay > 0) AS late_rows, max(delay)::INT AS max_delay_days
FROM (SELECT *, make_timestamp(epoch_us(received_at))::DATE - file_date AS delay FROM arrivals) GROUP BY ALL
