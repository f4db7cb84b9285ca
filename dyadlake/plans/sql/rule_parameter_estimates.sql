-- How often each rule with a chance took it in each run, with a Wilson interval.
WITH rules(player, parameter, stated, answers, event) AS (
    VALUES ('generous_tit_for_tat', 'generosity', 0.1::DOUBLE, 'D', 'C'),
           ('joss', 'sneak_rate', 0.1, 'C', 'D'), ('random', 'p_cooperate', 0.5, 'CD', 'C')
), moves AS (
    SELECT *, lag(opponent_action, 1, 'C') OVER (
        PARTITION BY run_id, match_id, player_slot ORDER BY round) AS answered
    FROM clean_rounds
), counts AS (
    SELECT run_id, player, parameter, stated, count(*) AS n, count(*) FILTER (action = event) AS k,
           k / n AS p, 3.29::DOUBLE AS z
    FROM moves JOIN rules USING (player) WHERE contains(answers, answered)
    GROUP BY run_id, player, parameter, stated
), intervals AS (
    SELECT *, (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
    FROM counts
)
SELECT run_id, player, parameter, stated, n AS n_trials, k AS n_events, p AS estimate,
       if(k = 0, 0, centre - margin) AS low, if(k = n, 1, centre + margin) AS high,
       stated BETWEEN low AND high AS plausible
FROM intervals
