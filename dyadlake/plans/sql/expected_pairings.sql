-- Every pair of roster entries, numbered in roster order.
WITH seats AS (
    SELECT *, unnest(strategies) AS name, generate_subscripts(strategies, 1) AS seat
    FROM run_manifests
)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY a.seat, b.seat) - 1 AS match_id,
       a.name AS player_a, b.name AS player_b,
       coalesce(starts_with(a.name, 'llm_') OR starts_with(b.name, 'llm_'), false) AS is_llm,
       if(is_llm, a.llm_n_rounds, a.n_rounds) AS planned_rounds
FROM seats a JOIN seats b USING (run_id)
WHERE a.seat < b.seat OR (a.seat = b.seat AND a.include_self_play)
