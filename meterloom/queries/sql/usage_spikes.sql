-- uses: usage_history
SELECT utility, account, meter_no, count(*) AS n_reads, median(rate) AS median_daily, max(rate) AS peak_daily,
       first(start_date ORDER BY rate DESC, start_date) AS peak_start,
       CASE WHEN median(rate) > 0 THEN max(rate) / median(rate) END AS spike_ratio
FROM (SELECT *, usage / (end_date - start_date + 1) AS rate FROM usage_history) GROUP BY ALL
