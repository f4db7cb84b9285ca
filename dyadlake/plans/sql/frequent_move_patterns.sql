-- Six-round patterns with at least 2% of a player's occurrences.
WITH occurrences AS (
    SELECT player, string_agg(action || opponent_action, ' ') OVER (
        PARTITION BY run_id, match_id, player_slot ORDER BY round ROWS 5 PRECEDING) AS pattern
    FROM clean_rounds
)
SELECT player, pattern, count(*) AS n_estimated,
       (sum(count(*)) OVER (PARTITION BY player))::BIGINT AS n_total
FROM occurrences WHERE length(pattern) = 17 GROUP BY player, pattern
QUALIFY 50 * n_estimated >= n_total
