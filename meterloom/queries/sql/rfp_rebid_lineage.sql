-- uses: rfp_pairs
WITH RECURSIVE parents AS (
    SELECT utility, rfp_a AS rfp_name, rfp_b AS parent_rfp, shared_accounts FROM rfp_pairs WHERE row_b < row_a
    QUALIFY row_number() OVER (PARTITION BY utility, rfp_a ORDER BY shared_accounts DESC, row_b DESC) = 1
), lineage AS (
    SELECT DISTINCT utility, rfp_name, NULL::VARCHAR AS parent_rfp, 0::BIGINT AS shared_accounts,
           rfp_name AS root_rfp, 0 AS depth
    FROM rfp_members ANTI JOIN parents USING (utility, rfp_name)
    UNION ALL
    SELECT p.*, root_rfp, depth + 1 FROM lineage l JOIN parents p ON p.utility = l.utility AND p.parent_rfp = l.rfp_name
)
SELECT * FROM lineage
