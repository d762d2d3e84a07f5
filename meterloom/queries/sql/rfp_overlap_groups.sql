-- uses: rfp_pairs
WITH RECURSIVE reach AS (
    SELECT utility, rfp_a, rfp_b FROM rfp_pairs
    UNION
    SELECT r.utility, r.rfp_a, p.rfp_b FROM reach r JOIN rfp_pairs p ON p.utility = r.utility AND p.rfp_a = r.rfp_b
)
SELECT r.utility, rfp_a AS rfp_name, min(rfp_b) AS group_rfp, count(DISTINCT rfp_b) AS group_rfps,
       count(DISTINCT account) AS group_accounts
FROM reach r JOIN rfp_members m ON m.utility = r.utility AND m.rfp_name = r.rfp_b GROUP BY r.utility, rfp_a
