-- uses: parse_date_lenient
SELECT DISTINCT raw_text, parsed FROM parse_date_lenient WHERE parsed IS NOT NULL
