-- uses: latest_snapshot_file
WITH split AS (
    SELECT utility, path, line_no, [
        nullif(CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END, '')
        FOR f IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields, trim(fields[3], ' ') AS t
    FROM snapshot_lines JOIN latest_snapshot_file USING (path)
), dated AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(t[:10], '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
    END AS guess, CASE WHEN year(guess) BETWEEN 1678 AND 2261 THEN strftime(guess, '%Y%m%d') END AS date_key
    FROM split
)
SELECT utility, path, line_no, fields[1] AS row_id, fields[2] AS account, date_key,
       CASE WHEN isfinite(try_cast(fields[4] AS DOUBLE)) THEN try_cast(fields[4] AS DOUBLE) END AS capacity_tag,
       fields[5] AS site, bool_and(t IS NULL OR date_key IS NOT NULL) OVER (PARTITION BY path) AS file_ok
FROM dated
