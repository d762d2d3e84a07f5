-- uses: submissions_clean
SELECT utility, max(day_submitted) AS latest_day FROM submissions_clean GROUP BY utility
