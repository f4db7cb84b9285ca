-- Leaderboard rows of the long runs with a temptation of 5 or 10.
SELECT run_id, player, created_at, seed, payoff_temptation, rank, total_score, avg_score_per_round,
       coop_rate, row_number() OVER (ORDER BY player, created_at, run_id) AS position
FROM cross_run_summary WHERE payoff_temptation IN (5, 10) AND n_rounds = 2000
