-- uses: submissions_clean, readable_dates
SELECT utility, row_no, typed.day_submitted AS typed_day, clean.day_submitted
FROM submissions_clean clean JOIN submissions typed USING (utility, row_no)
WHERE typed.day_submitted IS NOT NULL AND typed.day_submitted NOT IN (SELECT raw_text FROM readable_dates)
