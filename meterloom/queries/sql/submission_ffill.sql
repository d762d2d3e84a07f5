-- uses: submissions_clean, readable_dates
SELECT clean.*,
       max(if(parsed IS NULL, NULL, row_no)) OVER above AS day_submitted_row,
       max(if(typed.rfp_name IS NULL, NULL, row_no)) OVER above AS rfp_name_row,
       max(if(typed.broker IS NULL, NULL, row_no)) OVER above AS broker_row
FROM submissions_clean clean JOIN submissions typed USING (utility, row_no)
LEFT JOIN readable_dates ON raw_text = typed.day_submitted
WINDOW above AS (PARTITION BY utility ORDER BY row_no)
