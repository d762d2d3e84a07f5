-- uses: submission_project
WITH cells AS (
    SELECT utility, row_no, unnest(['account', 'rfp_name', 'broker']) AS field,
           unnest([account, rfp_name, broker]) AS typed
    FROM submission_project
)
SELECT *, regexp_replace(typed, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS stripped
FROM cells WHERE stripped != typed
