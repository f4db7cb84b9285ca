-- Results and behaviour per player and set of payoffs.
SELECT c.payoff_reward, c.payoff_temptation, c.payoff_sucker, c.payoff_punishment, player, regime,
       count(*) AS n_runs, count(*) FILTER (rank = 1) AS n_first,
       avg(avg_score_per_round) AS avg_score_per_round, avg(coop_rate) AS coop_rate,
       sum(forgiveness_events) / nullif(sum(betrayal_responses), 0) AS forgiveness_rate
FROM cross_run_summary c
JOIN forgiveness_index USING (run_id, player) JOIN payoff_regime USING (run_id)
GROUP BY ALL
