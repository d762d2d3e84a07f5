-- uses: usage_history
WITH steps AS (
    SELECT utility, lead(start_date) OVER reads - end_date AS step FROM usage_history
    WINDOW reads AS (PARTITION BY utility, account, meter_no ORDER BY start_date, end_date)
), counts AS (
    SELECT utility, read_type, count(step) AS n_pairs, count(*) FILTER (step = 1) AS abutting,
           count(*) FILTER (step = 0) AS one_day_overlaps, count(*) FILTER (step = 2) AS one_day_gaps
    FROM utility_profiles LEFT JOIN steps USING (utility) GROUP BY ALL
)
SELECT *, read_type + (one_day_overlaps > n_pairs / 2)::INT - (one_day_gaps > n_pairs / 2)::INT
          AS suggested_read_type
FROM counts
