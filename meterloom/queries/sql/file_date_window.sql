-- uses: latest_submission
WITH days AS (
    SELECT *, unnest(generate_series(latest_day - 60, DATE '2024-04-03', INTERVAL 1 DAY))::DATE AS file_date
    FROM latest_submission
)
SELECT utility, file_date, strftime(file_date, '%Y%m%d') AS date_key, latest_day FROM days
