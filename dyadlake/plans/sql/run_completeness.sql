-- Each logged or planned match of a started run.
WITH matches AS (
    SELECT run_id, match_id, player_a, player_b, is_llm IS NOT NULL AS listed, logged,
           greatest(coalesce(planned_rounds, 0), 0) AS planned_rounds
    FROM (SELECT * FROM expected_pairings WHERE run_id IN (SELECT run_id FROM match_rounds))
    FULL JOIN (SELECT DISTINCT run_id, match_id, true AS logged FROM match_rounds)
    USING (run_id, match_id)
), present AS (
    SELECT run_id, match_id, round, count(*) AS slots
    FROM clean_rounds GROUP BY ALL HAVING slots = 2
), progress AS (
    SELECT run_id, match_id, count(slots) AS n, min(round) FILTER (slots IS NULL) AS first_missing
    FROM (SELECT run_id, match_id, unnest(range(1, planned_rounds + 1)) AS round FROM matches)
    LEFT JOIN present USING (run_id, match_id, round) GROUP BY run_id, match_id
)
SELECT run_id, match_id,
       CASE WHEN NOT listed THEN 'unplanned'
            WHEN logged IS NULL THEN 'missing'
            WHEN EXISTS (SELECT 1 FROM match_rounds r
                         WHERE r.run_id = m.run_id AND r.match_id = m.match_id
                           AND (r.player_a IS DISTINCT FROM m.player_a
                                OR r.player_b IS DISTINCT FROM m.player_b)) THEN 'wrong_players'
            WHEN n < planned_rounds THEN 'incomplete'
            ELSE 'complete' END AS status,
       planned_rounds, coalesce(n, 0) AS n_present, first_missing AS first_missing_round
FROM matches m LEFT JOIN progress USING (run_id, match_id)
