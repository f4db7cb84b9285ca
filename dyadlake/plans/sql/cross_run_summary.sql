-- Leaderboard rows beside their run's settings.
SELECT run_id, created_at, seed, n_rounds, COLUMNS('^payoff_'), player, rank, total_score,
       avg_score_per_round, coop_rate, wins, losses, draws
FROM run_manifests JOIN tournament_summary USING (run_id)
