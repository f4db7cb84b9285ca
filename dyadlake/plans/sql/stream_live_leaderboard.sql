-- Standings by plain points.
SELECT run_id, player, count(*) AS n_moves, sum(payoff)::BIGINT AS points,
       avg((action = 'C')::INT) AS coop_rate,
       rank() OVER (PARTITION BY run_id ORDER BY sum(payoff) DESC) AS rank
FROM scored_views GROUP BY run_id, player
