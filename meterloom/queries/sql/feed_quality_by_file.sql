-- uses: inspected_reads
SELECT utility, path, count(*) AS n_rows, sum(copies - 1)::BIGINT AS reloaded_rows,
       count(*) FILTER (verdict = 'unknown_utility') AS unknown_utility,
       count(*) FILTER (verdict = 'no_account') AS no_account, count(*) FILTER (verdict = 'bad_date') AS bad_date,
       count(*) FILTER (verdict = 'no_days') AS no_days, count(*) FILTER (verdict = 'no_usage') AS no_usage,
       count(*) FILTER (verdict = 'usable') AS usable
FROM (SELECT utility, path, row_no, verdict, count(*) AS copies FROM inspected_reads GROUP BY ALL) GROUP BY ALL
