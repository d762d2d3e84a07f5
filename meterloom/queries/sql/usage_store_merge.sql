-- uses: read_versions
WITH batched AS (
    SELECT *, make_timestamp(epoch_us(received_at)) AS received,
           CASE WHEN received < DATE '2024-03-01' THEN 1 WHEN received < DATE '2024-04-01' THEN 2 ELSE 3 END AS batch
    FROM read_versions
)
SELECT utility, account, meter_no, start_date, end_date,
       arg_max(usage, delivery_no) AS usage, arg_max(file_date, delivery_no) AS file_date,
       min(batch) AS first_batch, arg_max(batch, delivery_no) AS stored_batch
FROM batched GROUP BY ALL
