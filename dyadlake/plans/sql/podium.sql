-- The top three of the long runs with seed 42.
SELECT run_id, player, payoff_temptation, payoff_reward, rank, avg_score_per_round,
       row_number() OVER (ORDER BY payoff_temptation, rank, run_id, player) AS position
FROM cross_run_summary WHERE rank <= 3 AND seed = 42 AND n_rounds = 2000
