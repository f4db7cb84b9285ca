-- Scores and ranks over runs that differ only in match length.
WITH grouped AS (
    SELECT *, min(run_id) OVER study AS group_id
    FROM tournament_summary JOIN run_manifests USING (run_id)
    WINDOW study AS (
        PARTITION BY seed, strategies, llm_n_rounds, ollama_model, include_self_play,
                     payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment)
    QUALIFY count(DISTINCT n_rounds) OVER study >= 2
), lengths AS (
    SELECT group_id, player, n_rounds, count(*) AS n_runs,
           avg(avg_score_per_round) AS avg_score_per_round, avg(rank) AS mean_rank
    FROM grouped GROUP BY ALL
)
SELECT *, lag(n_rounds) OVER series AS shorter_n_rounds,
       lag(avg_score_per_round) OVER series AS shorter_score_per_round
FROM lengths
WINDOW series AS (PARTITION BY group_id, player ORDER BY n_rounds)
