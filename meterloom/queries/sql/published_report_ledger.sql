WITH files AS (
    SELECT path, modified_at, utility, path[length(output_folder) + 2:] AS rest
    FROM published_reports JOIN utility_profiles ON starts_with(path, output_folder || '/')
    WHERE regexp_full_match(rest, 'Q[1-4]_\d{4}/[^/]*\.xlsx')
), reports AS (
    SELECT path, modified_at, utility, rest[:7] AS quarter,
           regexp_replace(rest[9:], '( - \(\d{1,9}\))?\.xlsx$', '') AS rfp_name,
           coalesce(try_cast(regexp_extract(rest, ' - \((\d{1,9})\)\.xlsx$', 1) AS BIGINT), 0) AS not_back
    FROM files
)
SELECT path, utility, quarter, rfp_name, not_back,
       row_number() OVER (series ORDER BY modified_at, path) AS issue_no,
       bool_or(not_back = 0) OVER series AS closed
FROM reports WINDOW series AS (PARTITION BY utility, quarter, rfp_name)
