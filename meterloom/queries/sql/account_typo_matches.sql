-- uses: account_status
WITH unclaimed AS (
    SELECT utility, account AS candidate, count(*) AS candidate_reads
    FROM usage_dedup ANTI JOIN submission_lookback USING (utility, account) GROUP BY ALL
), pairs AS (
    SELECT *, [i FOR i IN range(1, length(account) + 1) IF account[i] <> candidate[i]] AS wrong
    FROM account_status JOIN unclaimed USING (utility)
    WHERE status = 'Not Back' AND length(account) = length(candidate)
)
SELECT utility, account, candidate, rfp_name, if(len(wrong) = 1, 'substitution', 'swap') AS slip, candidate_reads
FROM pairs
WHERE len(wrong) = 1
   OR (wrong = [wrong[1], wrong[1] + 1]
       AND account[wrong[1]] = candidate[wrong[2]] AND account[wrong[2]] = candidate[wrong[1]])
