-- Breaches of mutual cooperation per betrayed player, and their repair.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, match_id, player_slot ORDER BY round) AS k
    FROM silver_rounds
), waits AS (
    SELECT *, min(k) FILTER (mutual_cooperation) OVER (
        PARTITION BY run_id, match_id, player_slot ORDER BY k DESC) - k AS wait
    FROM numbered
)
SELECT player, count(*) AS n_breaches, count(wait) AS n_repaired,
       count(wait) / count(*) AS repair_rate, avg(wait) AS mean_rounds_to_repair
FROM waits WHERE prev_action || prev_opponent_action || action || opponent_action = 'CCCD'
GROUP BY player
