-- Each run's mean payoff on the scale from punishment to reward.
SELECT run_id, count(*) AS n_moves, avg(mutual_cooperation::INT) AS mutual_coop_rate,
       avg(mutual_defection::INT) AS mutual_defection_rate, avg(payoff) AS avg_payoff, regime,
       avg((payoff - payoff_punishment) / (payoff_reward - payoff_punishment))
           FILTER (payoff_reward > payoff_punishment) AS surplus
FROM silver_rounds JOIN payoff_regime USING (run_id) GROUP BY run_id, regime
