-- uses: submissions_clean, readable_dates
WITH cells AS (
    SELECT s.*, acct_len, parsed, clean.rfp_name AS clean_name,
           regexp_replace(s.account, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS number
    FROM submissions s JOIN utility_profiles USING (utility)
    LEFT JOIN submissions_clean clean USING (utility, row_no)
    LEFT JOIN readable_dates ON raw_text = s.day_submitted
)
SELECT utility, row_no, 'lost_heading' AS warning, rfp_name AS typed
FROM cells WHERE account IS NULL AND rfp_name IS NOT NULL
UNION ALL SELECT utility, row_no, 'future_day', day_submitted
FROM cells WHERE account IS NOT NULL AND parsed > DATE '2024-04-02'
UNION ALL SELECT utility, row_no, 'blank_name', rfp_name FROM cells WHERE rfp_name IS NOT NULL AND clean_name = ''
UNION ALL SELECT utility, row_no, 'not_a_number', account FROM cells WHERE NOT regexp_full_match(number, '\d+')
UNION ALL SELECT utility, row_no, 'too_long', account FROM cells WHERE length(number) > acct_len
