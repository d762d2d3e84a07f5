-- uses: submissions_clean, latest_submission
SELECT * FROM submissions_clean JOIN latest_submission USING (utility) WHERE day_submitted >= latest_day - 60
