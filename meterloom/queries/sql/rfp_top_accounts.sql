-- uses: annual_usage
SELECT utility, rfp_name, row_number() OVER (rfp ORDER BY annual_use DESC, account)::INT AS place,
       account, n_months, annual_use,
       CASE WHEN sum(annual_use) OVER rfp > 0 THEN annual_use / sum(annual_use) OVER rfp END AS share
FROM annual_usage WINDOW rfp AS (PARTITION BY utility, rfp_name) QUALIFY place <= 5
