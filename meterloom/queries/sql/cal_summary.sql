-- uses: calendar_profile
SELECT utility, account, rfp_name,
       row_number() OVER (PARTITION BY utility, rfp_name ORDER BY account) AS sheet_row, COLUMNS('^m\d\d$')
FROM (SELECT utility, account, rfp_name, printf('m%02d', attr_month) AS m, typical_use FROM calendar_profile)
PIVOT (max(typical_use) FOR m IN (m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12))
