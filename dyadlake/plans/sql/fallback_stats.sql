-- Calls and fallbacks per run.
SELECT run_id, count(DISTINCT call_seq) AS n_decisions,
       count(DISTINCT call_seq) FILTER (fallback) AS n_fallbacks,
       n_fallbacks / n_decisions AS fallback_rate
FROM llm_decisions GROUP BY run_id
