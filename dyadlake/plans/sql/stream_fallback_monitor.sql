-- Calls per model and ten minutes.
SELECT model, to_timestamp(floor(epoch(called_at) / 600) * 600) AS window_start,
       count(*) AS n_calls, count(*) FILTER (fallback) AS n_fallbacks,
       n_fallbacks / n_calls AS fallback_rate,
       avg(latency_ms) FILTER (isfinite(latency_ms)) AS avg_latency_ms,
       n_calls >= 10 AND fallback_rate > 0.5 AS alert
FROM (SELECT DISTINCT * FROM llm_decisions) GROUP BY model, window_start
