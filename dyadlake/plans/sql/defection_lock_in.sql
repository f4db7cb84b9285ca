-- Sides with at least ten rows after their last cooperation.
WITH sides AS (
    SELECT run_id, match_id, player_slot, arg_min(player, round) AS player,
           arg_min(opponent, round) AS opponent, max(round) FILTER (action = 'C') AS last_c,
           arg_max(opponent_action = 'D', round) FILTER (action = 'C') AS provoked
    FROM clean_rounds GROUP BY run_id, match_id, player_slot
)
SELECT run_id, match_id, player_slot, s.player, s.opponent, min(round) AS lock_round,
       count(*) AS n_locked, provoked, count(*) FILTER (opponent_action = 'C') AS n_offers_refused
FROM sides s JOIN clean_rounds USING (run_id, match_id, player_slot)
WHERE round > last_c GROUP BY ALL HAVING count(*) >= 10
