-- Model moves and calls that disagree.
WITH moves AS (
    SELECT *, player_slot AS slot FROM clean_rounds WHERE starts_with(player, 'llm_')
), decisions AS (
    SELECT *, count(DISTINCT call_seq) OVER one_move AS n_calls
    FROM llm_decisions
    WINDOW one_move AS (PARTITION BY run_id, match_id, slot, round)
    QUALIFY row_number() OVER (one_move ORDER BY call_seq) = 1
)
SELECT run_id, match_id, slot, round,
       CASE WHEN d.call_seq IS NULL THEN 'no_decision'
            WHEN m.player IS NULL THEN 'no_move'
            WHEN m.action <> d.action THEN 'action_differs'
            WHEN m.reasoning IS DISTINCT FROM d.reasoning THEN 'reasoning_differs'
            WHEN d.n_calls > 1 THEN 'called_again' END AS problem,
       coalesce(d.n_calls, 0) AS n_calls, m.action AS move_action, d.action AS decision_action
FROM moves m FULL JOIN decisions d USING (run_id, match_id, slot, round)
WHERE problem IS NOT NULL
