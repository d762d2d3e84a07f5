-- uses: keyed_reads
SELECT utility, path,
       CASE WHEN isfinite(projected_usage) THEN 'ProjectedUsage'
            WHEN isfinite(total_usage) THEN 'TotalUsage' END AS header,
       count(*) AS n_rows, sum(usage) AS usage
FROM keyed_reads GROUP BY ALL
