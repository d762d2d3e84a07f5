-- uses: monthly_usage
SELECT *, row_number() OVER (PARTITION BY utility, rfp_name ORDER BY attr)::INT AS month_col
FROM (SELECT DISTINCT utility, rfp_name, attr FROM monthly_usage)
