-- uses: rfp_pairs
SELECT utility, rfp_a, rfp_b, shared_accounts, shared_accounts / (sizes - shared_accounts) AS jaccard
FROM rfp_pairs WHERE rfp_a < rfp_b AND jaccard >= 0.5
