-- Opening, niceness, retaliation and peace per player.
WITH known AS (
    SELECT run_id, match_id, player_slot, round, action, opponent_action,
           first(player) OVER side AS player, lag(opponent_action) OVER side AS o1,
           lag(opponent_action, 2) OVER side AS o2
    FROM clean_rounds
    WINDOW side AS (PARTITION BY run_id, match_id, player_slot ORDER BY round)
), sides AS (
    SELECT player, arg_min(action, round) AS opening, min(round) FILTER (action = 'D') AS own_first,
           min(round) FILTER (opponent_action = 'D') AS their_first
    FROM known GROUP BY run_id, match_id, player_slot, player
)
SELECT *
FROM (SELECT player, count(*) AS n_sides, avg((opening = 'C')::INT) AS opening_coop_rate,
             avg(if(own_first IS NULL OR own_first > their_first, 1, 0)) AS nice_rate
      FROM sides GROUP BY player)
JOIN (SELECT player, avg((action = 'D')::INT) FILTER (o1 = 'D') AS retaliation_rate,
             avg((action = 'C')::INT) FILTER (o1 = 'C' AND o2 = 'D') AS peace_rate
      FROM known GROUP BY player) USING (player)
