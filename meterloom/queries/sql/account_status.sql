-- uses: first_submission, usage_dedup, keyed_responses
WITH first_response AS (
    SELECT utility, account, description, reason
    FROM keyed_responses JOIN file_date_window USING (utility, file_date)
    QUALIFY row_number() OVER (PARTITION BY utility, account ORDER BY src_rank, file_date, path, row_no) = 1
)
SELECT utility, account, row_no, rfp_name,
       CASE WHEN EXISTS (FROM usage_dedup r WHERE r.utility = s.utility AND r.account = s.account)
            THEN 'Back' ELSE 'Not Back' END AS status,
       description, reason
FROM first_submission s LEFT JOIN first_response USING (utility, account)
