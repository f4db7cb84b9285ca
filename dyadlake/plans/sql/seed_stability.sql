-- Rank spread over runs that differ only by seed.
WITH grouped AS (
    SELECT *, min(run_id) OVER (
        PARTITION BY strategies, n_rounds, llm_n_rounds, ollama_model, include_self_play,
                     payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment) AS group_id
    FROM tournament_summary JOIN run_manifests USING (run_id) WHERE seed IS NOT NULL
)
SELECT group_id, player, count(*) AS n_runs, count(DISTINCT seed) AS n_seeds,
       min(rank) AS best_rank, max(rank) AS worst_rank, worst_rank - best_rank AS rank_spread,
       rank_spread <= 2 AS stable
FROM grouped GROUP BY group_id, player HAVING n_seeds >= 2
