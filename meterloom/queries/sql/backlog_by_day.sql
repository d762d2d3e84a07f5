-- uses: usage_turnaround, file_date_window
SELECT utility, file_date AS on_date, count(*) FILTER (day_submitted = file_date) AS submitted,
       count(*) FILTER (usage_date = file_date) AS served,
       count(*) FILTER (day_submitted <= file_date AND (usage_date IS NULL OR usage_date > file_date)) AS still_open
FROM file_date_window LEFT JOIN usage_turnaround USING (utility) GROUP BY ALL
