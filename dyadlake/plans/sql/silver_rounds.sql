-- Clean rounds with outcomes, memory, rates, reactions and buckets.
SELECT *,
       action = 'C' AS cooperated,
       opponent_action = 'D' AS betrayed,
       action || opponent_action = 'CC' AS mutual_cooperation,
       action || opponent_action = 'DD' AS mutual_defection,
       (floor((round - 1) / 100) * 100 + 1)::INT AS round_bucket,
       lag(action) OVER side AS prev_action,
       lag(opponent_action) OVER side AS prev_opponent_action,
       avg((action = 'C')::INT) OVER (side ROWS UNBOUNDED PRECEDING) AS coop_rate_so_far,
       avg((action = 'C')::INT) OVER (side ROWS 49 PRECEDING) AS rolling_coop_rate,
       (sum((action = 'D')::INT) OVER side)::BIGINT AS defections_so_far,
       coalesce(lag(opponent_action) OVER side || action = 'DC', false) AS forgave,
       coalesce(lag(opponent_action) OVER side || action = 'DD', false) AS retaliated
FROM clean_rounds
WINDOW side AS (PARTITION BY run_id, match_id, player_slot ORDER BY round)
