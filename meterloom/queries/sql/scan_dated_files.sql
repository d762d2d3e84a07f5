-- uses: file_date_window
WITH named AS (
    SELECT path, p.*, path[length(folder) + 2:] AS name
    FROM feed_files JOIN feed_patterns p ON starts_with(path, folder || '/')
    WHERE name NOT LIKE '%/%' AND length(name) = prefix_len + 19 AND ends_with(name, '.xlsx')
), matched AS (
    SELECT n.utility, feed, path, src_rank, file_date
    FROM named n JOIN file_date_window w ON w.utility = n.utility AND date_key = substr(name, prefix_len + 1, 8)
    QUALIFY row_number() OVER (PARTITION BY n.utility, feed, path ORDER BY src_rank) = 1
)
SELECT *, row_number() OVER (PARTITION BY utility, feed ORDER BY src_rank, file_date, path) AS file_no FROM matched
