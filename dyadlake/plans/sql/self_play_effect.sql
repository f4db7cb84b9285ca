-- Scores and ranks over runs that differ only in self-play.
WITH grouped AS (
    SELECT *, min(run_id) OVER (
        PARTITION BY seed, strategies, n_rounds, llm_n_rounds, ollama_model,
                     payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment) AS group_id
    FROM tournament_summary JOIN run_manifests USING (run_id)
), arms AS (
    SELECT group_id, player, include_self_play, count(*) AS n_runs,
           avg(avg_score_per_round) AS score, avg(rank) AS rank
    FROM grouped GROUP BY ALL
)
SELECT group_id, player, a.n_runs AS n_runs_with, b.n_runs AS n_runs_without, a.score AS score_with,
       b.score AS score_without, a.rank AS rank_with, b.rank AS rank_without
FROM arms a JOIN arms b USING (group_id, player)
WHERE a.include_self_play AND NOT b.include_self_play
