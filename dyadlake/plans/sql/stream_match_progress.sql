-- Received and unbroken rounds per live match.
WITH counted AS (
    SELECT *, count(*) FILTER (round >= 1) OVER (PARTITION BY run_id, match_id ORDER BY round) AS k
    FROM clean_moves
)
SELECT run_id, match_id, planned_rounds, max(k) AS n_received,
       max(if(k = round, k, 0)) AS unbroken_to,
       coalesce(unbroken_to >= planned_rounds, false) AS complete, max(played_at) AS last_played_at
FROM counted LEFT JOIN expected_pairings USING (run_id, match_id)
GROUP BY run_id, match_id, planned_rounds
