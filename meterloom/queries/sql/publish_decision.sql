-- uses: rfp_completeness
WITH RECURSIVE named AS (
    SELECT *, output_folder || '/Q2_2024/' || rfp_name || '.xlsx' AS complete_path,
           output_folder || '/Q2_2024/' || rfp_name || ' - (' || not_back || ').xlsx' AS partial_path,
           if(not_back > 0, partial_path, complete_path) AS own_path
    FROM rfp_completeness JOIN utility_profiles USING (utility)
), due AS (
    SELECT *, row_number() OVER (PARTITION BY utility ORDER BY rfp_no) AS turn FROM named
    WHERE joined_reads > 0 AND complete_path NOT IN (SELECT path FROM published_reports)
      AND partial_path NOT IN (SELECT path FROM published_reports)
), turns AS (
    SELECT utility, turn, rfp_name, true AS publishes, [own_path] AS taken FROM due WHERE turn = 1
    UNION ALL
    SELECT due.utility, due.turn, due.rfp_name, NOT list_has_any(taken, [complete_path, partial_path]),
           if(list_has_any(taken, [complete_path, partial_path]), taken, list_append(taken, own_path))
    FROM turns JOIN due ON due.utility = turns.utility AND due.turn = turns.turn + 1
)
SELECT utility, rfp_name, 'Q2_2024' AS quarter, not_back,
       CASE WHEN joined_reads = 0 THEN 'no_data' WHEN publishes THEN 'publish' ELSE 'exists' END AS decision,
       CASE WHEN publishes THEN own_path END AS report_path
FROM named LEFT JOIN turns USING (utility, rfp_name)
