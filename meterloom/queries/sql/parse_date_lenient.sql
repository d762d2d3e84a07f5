WITH texts AS (
    SELECT 'day_submitted' AS field, day_submitted AS raw_text FROM submissions
    UNION ALL SELECT 'from_date', from_date FROM usage_reads
    UNION ALL SELECT 'to_date', to_date FROM usage_reads
), counted AS (
    SELECT field, raw_text, trim(raw_text, ' ') AS t, count(*) AS n_rows
    FROM texts WHERE raw_text IS NOT NULL GROUP BY ALL
), guessed AS (
    SELECT *, CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
            THEN try_strptime(t[:10], '%Y-%m-%d')
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4}') THEN try_strptime(t, '%m/%d/%Y')
        WHEN regexp_full_match(t, '\d{8}') THEN try_strptime(t, '%Y%m%d')
    END::DATE AS guess
    FROM counted
)
SELECT field, raw_text, CASE WHEN year(guess) BETWEEN 1678 AND 2261 THEN guess END AS parsed, n_rows
FROM guessed
