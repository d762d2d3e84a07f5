-- uses: history_days
WITH days AS (
    SELECT utility, account, day, count(*) FILTER (day = start_date) AS starts,
           day - row_number() OVER (PARTITION BY utility, account ORDER BY day)::INT AS run
    FROM history_days GROUP BY utility, account, day
), spans AS (
    SELECT utility, account, min(day) AS span_start, max(day) AS span_end, count(*)::INT AS span_days,
           sum(starts)::BIGINT AS n_reads
    FROM days GROUP BY utility, account, run
)
SELECT *, (span_start - lag(span_end) OVER (PARTITION BY utility, account ORDER BY span_start) - 1)::INT AS gap_days
FROM spans
