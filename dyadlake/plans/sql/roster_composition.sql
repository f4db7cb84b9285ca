-- Behaviour per player and kind of pool under the classic payoffs.
WITH pools AS (
    SELECT run_id,
           len([name FOR name IN strategies
                IF name IN ('always_defect', 'suspicious_tit_for_tat', 'joss', 'random')]) AS n,
           CASE WHEN n = 0 THEN 'nice' WHEN n >= len(strategies) / 2 THEN 'hostile'
                ELSE 'mixed' END AS pool
    FROM run_manifests
    WHERE (payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment) = (3, 5, 0, 1)
)
SELECT player, pool, count(*) AS n_runs, avg(avg_score_per_round) AS avg_score_per_round,
       avg(coop_rate) AS coop_rate,
       sum(forgiveness_events) / nullif(sum(betrayal_responses), 0) AS forgiveness_rate
FROM cross_run_summary JOIN forgiveness_index USING (run_id, player) JOIN pools USING (run_id)
GROUP BY ALL
