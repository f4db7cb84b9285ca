-- What Bronze holds for each run with a manifest.
WITH logged AS (
    SELECT run_id, count(DISTINCT match_id) AS matches, count(*) AS n_rows,
           sum(coalesce(payoff_a, 0) + coalesce(payoff_b, 0))::BIGINT AS points
    FROM match_rounds GROUP BY ALL
), called AS (SELECT run_id, count(*) AS calls FROM llm_decisions GROUP BY ALL)
SELECT run_id, if(created_at < TIMESTAMPTZ '2025-03-17 00:00:00+00', 1, 2) AS delivery,
       coalesce(matches, 0) AS n_matches, coalesce(n_rows, 0) AS n_rows,
       coalesce(calls, 0) AS n_llm_decisions, coalesce(points, 0) AS payoff_total
FROM run_manifests LEFT JOIN logged USING (run_id) LEFT JOIN called USING (run_id)
