-- uses: keyed_reads
SELECT DISTINCT utility, raw_account AS account, from_date, to_date, usage FROM keyed_reads
