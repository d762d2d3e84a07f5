-- uses: calendar_profile
SELECT utility, account, rfp_name, count(*)::INT AS n_months, sum(typical_use) AS annual_use
FROM calendar_profile GROUP BY ALL
