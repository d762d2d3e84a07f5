-- uses: published_report_ledger
WITH saved AS (SELECT path, make_timestamp(epoch_us(modified_at)) AS utc FROM published_reports)
SELECT utility, quarter, 'Q' || quarter(utc) || '_' || year(utc) AS saved_in, count(*) AS n_reports
FROM published_report_ledger JOIN saved USING (path) GROUP BY ALL
