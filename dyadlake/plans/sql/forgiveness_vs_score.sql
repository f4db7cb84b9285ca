-- Forgiveness beside score and rank.
SELECT run_id, player, betrayal_responses, forgiveness_rate, total_score, avg_score_per_round, rank
FROM forgiveness_index JOIN tournament_summary USING (run_id, player)
