-- Planned model calls per run, at the model's mean latency.
WITH planned AS (
    SELECT run_id, ollama_model AS model,
           llm_n_rounds * (count(*) FILTER (starts_with(player_a, 'llm_'))
                           + count(*) FILTER (starts_with(player_b, 'llm_'))) AS planned_calls
    FROM run_manifests LEFT JOIN expected_pairings USING (run_id)
    WHERE len([name FOR name IN strategies IF starts_with(name, 'llm_')]) > 0
    GROUP BY run_id, model, llm_n_rounds
), latencies AS (
    SELECT model, avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency_ms
    FROM (SELECT DISTINCT * FROM llm_decisions) GROUP BY model
)
SELECT *, planned_calls * avg_latency_ms / 60000 AS minutes
FROM planned LEFT JOIN latencies USING (model)
