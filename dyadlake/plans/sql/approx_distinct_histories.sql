-- Distinct ten-round histories per player.
WITH faced AS (
    SELECT player, string_agg(action || opponent_action, '') OVER (
        PARTITION BY run_id, match_id, player_slot ORDER BY round
        ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history
    FROM clean_rounds
)
SELECT player, count(*) AS n_moves, count(DISTINCT history) AS n_histories
FROM faced WHERE length(history) = 20 GROUP BY player
