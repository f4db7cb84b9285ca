-- Cooperation and payoff per run, player and hundred rounds.
SELECT run_id, player, round_bucket,
       count(*) FILTER (action = 'C') / count(*) AS coop_rate,
       count(*) FILTER (action || opponent_action = 'CC') / count(*) AS mutual_coop_rate,
       sum(payoff) / count(*) AS avg_payoff, count(*) AS n_observations
FROM silver_rounds GROUP BY ALL
