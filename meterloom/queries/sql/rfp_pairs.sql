-- uses: rfp_members
SELECT utility, a.rfp_name AS rfp_a, b.rfp_name AS rfp_b, a.first_row AS row_a, b.first_row AS row_b,
       a.n_accounts + b.n_accounts AS sizes, count(*) AS shared_accounts
FROM rfp_members a JOIN rfp_members b USING (utility, account) GROUP BY ALL
