-- uses: inspected_reads
WITH guessed AS (
    SELECT DISTINCT raw_text, parsed, trim(raw_text, ' ') AS t, CASE
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d\d') THEN try_strptime(t, '%m/%d/%y')::DATE
        WHEN regexp_full_match(t, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]\d')
            THEN try_strptime(split_part(t, ' ', 1), '%m/%d/%Y')::DATE
        WHEN regexp_full_match(t, '\d{5}') THEN DATE '1899-12-30' + t::INT
    END AS guess
    FROM parse_date_lenient
), dates AS (
    SELECT raw_text, coalesce(parsed, CASE WHEN year(guess) BETWEEN 1678 AND 2261 THEN guess END) AS day FROM guessed
), reread AS (
    SELECT DISTINCT utility, path, row_no, account, f.day AS start_date, t.day - read_type AS end_date, usage,
           coalesce(meter_no, '') AS meter, file_date, src_rank,
           CASE WHEN start_date IS NULL OR end_date IS NULL THEN 'bad_date' WHEN end_date < start_date THEN 'no_days'
                WHEN usage IS NULL THEN 'no_usage' END AS fault
    FROM keyed_reads JOIN utility_profiles USING (utility)
    LEFT JOIN dates f ON f.raw_text = from_date LEFT JOIN dates t ON t.raw_text = to_date
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY utility, account, meter, start_date, end_date, fault
        ORDER BY file_date DESC, src_rank DESC, path DESC, row_no DESC
    ) AS age
    FROM reread
)
SELECT utility, path, row_no, account, start_date, end_date, usage,
       coalesce(fault, if(age = 1, 'recovered', 'superseded')) AS outcome
FROM ranked SEMI JOIN (FROM inspected_reads WHERE verdict = 'bad_date') USING (utility, path, row_no)
