-- uses: submission_project
SELECT utility, s.rfp_name AS typed_name, count(*) AS n_rows,
       regexp_replace(regexp_replace(s.rfp_name, '[#,@/?:;]', ' ', 'g'),
                      '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS rfp_name
FROM submission_project s WHERE s.rfp_name IS NOT NULL GROUP BY ALL
