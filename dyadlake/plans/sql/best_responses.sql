-- The players that earn most against each opponent of a run.
WITH earnings AS (
    SELECT run_id, player, opponent, sum(payoff) / count(*) AS u,
           rank() OVER (PARTITION BY run_id, opponent ORDER BY u DESC) AS place
    FROM clean_rounds GROUP BY run_id, player, opponent
)
SELECT run_id, opponent, max(u) AS best_payoff,
       list(player ORDER BY player) FILTER (place = 1) AS best_players,
       max(u) FILTER (player = opponent) AS self_payoff, self_payoff = best_payoff AS is_equilibrium
FROM earnings GROUP BY run_id, opponent
