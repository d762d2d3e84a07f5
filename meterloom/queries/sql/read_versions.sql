-- uses: inspected_reads
SELECT *, row_number() OVER (ORDER BY file_date, src_rank, path, row_no) AS delivery_no
FROM inspected_reads WHERE verdict = 'usable'
