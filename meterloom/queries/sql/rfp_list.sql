-- uses: submission_lookback
SELECT utility, rfp_name, min(row_no) AS first_row,
       row_number() OVER (PARTITION BY utility ORDER BY min(row_no)) AS rfp_no
FROM submission_lookback WHERE rfp_name IS NOT NULL GROUP BY utility, rfp_name
