-- What was known before each clean move.
SELECT run_id, match_id, player_slot, round, player, action, count(*) OVER past AS n_prior,
       coalesce(string_agg(opponent_action, '') OVER recent, '') AS opponent_recent,
       avg((action = 'C')::INT) OVER past AS own_coop_rate,
       avg((opponent_action = 'C')::INT) OVER past AS opponent_coop_rate,
       lag(action) OVER side AS prev_action
FROM clean_rounds
WINDOW side AS (PARTITION BY run_id, match_id, player_slot ORDER BY round),
       past AS (side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       recent AS (side ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
