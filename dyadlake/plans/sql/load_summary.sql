-- Each run's rows as they arrived, were kept and were dropped.
WITH runs AS (
    SELECT run_id FROM run_manifests UNION SELECT run_id FROM match_rounds
    UNION SELECT run_id FROM llm_decisions
), counts AS (
    SELECT run_id, count(DISTINCT match_id) AS n_matches, count(match_id) AS bronze_rows,
           count(payoff_a) FILTER (played) + count(payoff_b) FILTER (played) AS n_valid
    FROM runs LEFT JOIN (
        SELECT *, action_a IN ('C', 'D') AND action_b IN ('C', 'D') AND round IS NOT NULL AS played
        FROM match_rounds) USING (run_id)
    GROUP BY run_id
)
SELECT run_id, run_id IN (SELECT run_id FROM run_manifests) AS has_manifest, n_matches, bronze_rows,
       (SELECT count(*) FROM llm_decisions WHERE run_id = c.run_id) AS n_llm_decisions,
       coalesce(kept, 0) AS silver_rows, 2 * bronze_rows - n_valid AS n_invalid,
       n_valid - silver_rows AS n_repeated,
       bronze_rows > 0 AND run_id NOT IN (
           SELECT run_id FROM silver_attempts WHERE finished_at IS NOT NULL) AS pending
FROM counts c
LEFT JOIN (SELECT run_id, count(*) AS kept FROM clean_rounds GROUP BY ALL) USING (run_id)
