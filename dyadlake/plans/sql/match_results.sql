-- Each side's greatest running score against the other slot's.
WITH sides AS (
    SELECT run_id, match_id, player_slot, arg_min(player, round) AS player,
           arg_min(opponent, round) AS opponent, count(*) AS n_rounds,
           max(cumulative_score) AS final_score, avg((action = 'C')::INT) AS coop_rate
    FROM clean_rounds GROUP BY run_id, match_id, player_slot
)
SELECT own.* EXCLUDE (coop_rate), other.final_score AS opponent_final_score, own.coop_rate,
       CASE sign(own.final_score - other.final_score)
           WHEN 1 THEN 'win' WHEN -1 THEN 'loss' ELSE 'draw' END AS outcome
FROM sides own JOIN sides other USING (run_id, match_id)
WHERE own.player_slot <> other.player_slot
