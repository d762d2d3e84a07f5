SELECT utility, coalesce(r.ldc, ldc_code::VARCHAR) AS ldc, count(*) AS n_rows, count(*) - count(r.ldc) AS defaulted_rows
FROM usage_reads r JOIN utility_profiles USING (utility) GROUP BY 1, 2
