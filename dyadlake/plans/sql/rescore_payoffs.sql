-- Each run's ranking under six sets of payoffs.
WITH scenarios(scenario, cc, dc, cd, dd) AS (
    VALUES ('baseline', 3, 5, 0, 1), ('gentle', 3, 4, 0, 1), ('high_stakes', 6, 10, 0, 1),
           ('greed_trap', 3, 10, 0, 1), ('costly_betrayal', 3, 5, -2, 1),
           ('mild_punishment', 3, 5, 0, 2)
), ranked AS (
    SELECT run_id, scenario, player,
           sum(CASE action || opponent_action WHEN 'CC' THEN cc WHEN 'DC' THEN dc
                    WHEN 'CD' THEN cd ELSE dd END)::BIGINT AS total_score,
           rank() OVER (PARTITION BY run_id, scenario ORDER BY total_score DESC) AS rank
    FROM clean_rounds, scenarios GROUP BY run_id, scenario, player
)
SELECT r.*, b.rank - r.rank AS places_gained
FROM ranked r JOIN ranked b USING (run_id, player) WHERE b.scenario = 'baseline'
