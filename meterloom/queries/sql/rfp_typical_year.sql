-- uses: calendar_profile
WITH months AS (
    SELECT utility, rfp_name, attr_month, count(*) AS n_accounts, sum(typical_use) AS typical_use
    FROM calendar_profile GROUP BY ALL
)
SELECT *, sum(typical_use) OVER (PARTITION BY utility, rfp_name) AS annual_use,
       CASE WHEN annual_use > 0 THEN typical_use / annual_use END AS share
FROM months
