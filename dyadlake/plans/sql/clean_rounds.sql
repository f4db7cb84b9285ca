-- Each round from both slots; the first trusted row of a side and round.
WITH views AS (
    SELECT row_seq, run_id, match_id, round, 'a' AS player_slot, player_a AS player,
           player_b AS opponent, action_a AS action, action_b AS opponent_action,
           payoff_a AS payoff, cumulative_a AS cumulative_score, reasoning_a AS reasoning
    FROM match_rounds
    UNION ALL
    SELECT row_seq, run_id, match_id, round, 'b', player_b, player_a, action_b, action_a,
           payoff_b, cumulative_b, reasoning_b
    FROM match_rounds
)
SELECT * EXCLUDE (row_seq)
FROM views
WHERE action IN ('C', 'D') AND opponent_action IN ('C', 'D')
  AND round IS NOT NULL AND payoff IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_id, match_id, player_slot, round ORDER BY row_seq) = 1
