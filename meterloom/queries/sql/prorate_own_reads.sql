-- uses: keyed_reads, readable_dates
WITH periods AS (
    SELECT utility, raw_account AS account, rate_class, usage, f.parsed AS start_date,
           t.parsed - read_type - f.parsed + 1 AS n_days
    FROM keyed_reads JOIN utility_profiles USING (utility)
    JOIN readable_dates f ON f.raw_text = from_date JOIN readable_dates t ON t.raw_text = to_date
    WHERE raw_account IS NOT NULL
), days AS (SELECT *, usage / n_days AS use, start_date + unnest(range(n_days))::INT AS day FROM periods),
tab AS (
    SELECT utility, account, last_day(day)::VARCHAR AS period, min(rate_class) AS label, count(*) AS attr_days_sum,
           coalesce(sum(use), 0) AS amount
    FROM days GROUP BY ALL
)
SELECT 'tab' AS summary, * FROM tab
UNION ALL SELECT 'ts', * FROM tab WHERE attr_days_sum = day(period::DATE)
UNION ALL SELECT 'cal', utility, account, printf('%02d', month(day)), min(rate_class), count(*),
                 coalesce(sum(use), 0) / count(*) * day(last_day(make_date(2001, month(day), 1)))
FROM days GROUP BY utility, account, month(day)
