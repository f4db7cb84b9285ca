-- The texts behind each live move of a persona.
WITH known AS (
    SELECT *, string_agg(opponent_action, '') OVER recent AS their_recent,
           count(*) FILTER (opponent_action = 'C') OVER past / count(*) OVER past AS theirs,
           count(*) FILTER (action = 'C') OVER past / count(*) OVER past AS mine,
           lag(action || opponent_action) OVER side AS last_moves
    FROM move_views
    WINDOW side AS (PARTITION BY run_id, match_id, slot ORDER BY round),
           past AS (side ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
           recent AS (side ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT run_id, match_id, slot, round, player AS persona,
       concat('Points: CC ', payoff_reward, ', DC ', payoff_temptation, ', CD ', payoff_sucker,
              ', DD ', payoff_punishment, '. Length unknown.', chr(10), chr(10),
              persona_text) AS system_text,
       CASE WHEN last_moves IS NULL THEN concat('round=', round, '; no history')
            ELSE concat('round=', round, '; recent=', their_recent,
                        '; theirs=', round_even(theirs * 100, 0)::INT,
                        '%; mine=', round_even(mine * 100, 0)::INT,
                        '%; last=', last_moves) END AS prompt
FROM known JOIN run_manifests USING (run_id) JOIN strategy_registry ON strategy = player
WHERE persona_text IS NOT NULL
