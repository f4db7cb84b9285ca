-- The newest leaderboard overall and with a temptation of 5.
SELECT scope, run_id, created_at, player, rank, total_score, avg_score_per_round, coop_rate,
       wins, losses, draws
FROM (SELECT 'any' AS scope, * FROM cross_run_summary
      UNION ALL SELECT 'classic', * FROM cross_run_summary WHERE payoff_temptation = 5)
QUALIFY dense_rank() OVER (PARTITION BY scope ORDER BY created_at DESC, run_id DESC) = 1
