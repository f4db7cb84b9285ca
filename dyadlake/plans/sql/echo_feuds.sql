-- Stretches of at least four rounds of alternating one-sided defection.
WITH one_sided AS (
    SELECT *, (round % 2 = 0) = (action = 'D') AS phase,
           round - row_number() OVER (
               PARTITION BY run_id, match_id, phase ORDER BY round) AS stretch
    FROM clean_rounds WHERE player_slot = 'a' AND action <> opponent_action
), feuds AS (
    SELECT run_id, match_id, min(round) AS start_round, max(round) AS end_round,
           count(*) AS n_rounds, arg_min(player, round) AS player_a,
           arg_min(opponent, round) AS player_b,
           if(arg_min(action, round) = 'D', 'a', 'b') AS first_defector
    FROM one_sided GROUP BY run_id, match_id, phase, stretch HAVING count(*) >= 4
)
SELECT f.*, action || opponent_action AS next_moves
FROM feuds f LEFT JOIN clean_rounds c
  ON (c.run_id, c.match_id, c.player_slot, c.round) = (f.run_id, f.match_id, 'a', end_round + 1)
