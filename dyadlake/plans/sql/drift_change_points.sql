-- Each long, mixed side's sharpest split.
WITH splits AS (
    SELECT run_id, match_id, player_slot, first(player) OVER side AS player,
           lead(round) OVER side AS change_round, count(*) OVER side AS k, count(*) OVER whole AS n,
           count(*) FILTER (action = 'C') OVER side AS c,
           count(*) FILTER (action = 'C') OVER whole AS c_all
    FROM clean_rounds
    WINDOW whole AS (PARTITION BY run_id, match_id, player_slot), side AS (whole ORDER BY round)
)
SELECT run_id, match_id, player_slot, player, change_round, k AS n_before, n - k AS n_after,
       c / k AS coop_before, (c_all - c) / (n - k) AS coop_after
FROM splits WHERE n >= 20 AND c_all BETWEEN 1 AND n - 1 AND k < n
QUALIFY row_number() OVER (
    PARTITION BY run_id, match_id, player_slot ORDER BY abs(n * c - k * c_all) DESC, k) = 1
