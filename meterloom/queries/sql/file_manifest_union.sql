WITH named AS (
    SELECT path, p.*, path[length(folder) + 2:] AS name, substr(name, prefix_len + 1, 8) AS date_key
    FROM feed_files JOIN feed_patterns p ON starts_with(path, folder || '/')
    WHERE name NOT LIKE '%/%' AND length(name) = prefix_len + 19 AND ends_with(name, '.xlsx')
)
SELECT utility, feed, path, min(src_rank) AS src_rank, try_strptime(date_key, '%Y%m%d')::DATE AS file_date
FROM named WHERE regexp_full_match(date_key, '\d{8}') AND year(file_date) BETWEEN 1678 AND 2261 GROUP BY ALL
