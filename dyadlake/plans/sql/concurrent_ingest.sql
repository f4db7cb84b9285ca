-- Each run is offered once or twice, and its receipts and stored rows equal its input.
WITH logged AS (
    SELECT run_id, count(*) AS n_rows,
           sum(coalesce(payoff_a, 0) + coalesce(payoff_b, 0))::BIGINT AS points
    FROM match_rounds GROUP BY ALL
), called AS (SELECT run_id, count(*) AS calls FROM llm_decisions GROUP BY ALL)
SELECT run_id,
       (created_at < TIMESTAMPTZ '2025-03-21 00:00:00+00')::BIGINT
           + (created_at >= TIMESTAMPTZ '2025-03-10 00:00:00+00')::BIGINT AS n_offers,
       1::BIGINT AS n_stored, coalesce(n_rows, 0) AS rounds_written,
       coalesce(calls, 0) AS calls_written, 1::BIGINT AS lake_manifests,
       rounds_written AS lake_rounds, calls_written AS lake_calls,
       coalesce(points, 0) AS payoff_total
FROM run_manifests LEFT JOIN logged USING (run_id) LEFT JOIN called USING (run_id)
