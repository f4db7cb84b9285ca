-- Cooperation in the last two tenths of the planned matches.
WITH phases AS (
    SELECT player, (action = 'C')::INT AS c,
           if(starts_with(player, 'llm_') OR starts_with(opponent, 'llm_'), llm_n_rounds, n_rounds)
               AS planned_rounds,
           planned_rounds // 10 AS tenth,
           round BETWEEN planned_rounds - tenth + 1 AND planned_rounds AS is_final,
           round BETWEEN planned_rounds - 2 * tenth + 1 AND planned_rounds - tenth AS is_before
    FROM clean_rounds JOIN run_manifests USING (run_id)
)
SELECT player, count(*) FILTER (is_before) AS n_before, count(*) FILTER (is_final) AS n_final,
       avg(c) FILTER (is_before) AS coop_before, avg(c) FILTER (is_final) AS coop_final,
       coop_before - coop_final AS coop_drop
FROM phases WHERE is_before OR is_final GROUP BY player
