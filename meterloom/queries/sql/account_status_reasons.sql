-- uses: account_status, keyed_responses
WITH in_order AS (
    SELECT *, row_number() OVER (answers ORDER BY src_rank, file_date, path, row_no) AS place, count(*) OVER answers AS n
    FROM keyed_responses JOIN file_date_window USING (utility, file_date)
    WINDOW answers AS (PARTITION BY utility, account)
)
SELECT utility, account, status, f.path, s.description, s.reason,
       s.description IS DISTINCT FROM l.description OR s.reason IS DISTINCT FROM l.reason AS superseded
FROM account_status s JOIN in_order f USING (utility, account) JOIN in_order l USING (utility, account)
WHERE f.place = 1 AND l.place = l.n
