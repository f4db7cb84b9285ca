-- The first valid row of each live match and round.
SELECT *
FROM move_log
WHERE round IS NOT NULL AND action_a IN ('C', 'D') AND action_b IN ('C', 'D')
QUALIFY row_number() OVER (PARTITION BY run_id, match_id, round ORDER BY move_seq) = 1
