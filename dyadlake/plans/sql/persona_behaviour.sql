-- Cooperation and forgiveness of model players on the moves they chose.
WITH moves AS (
    SELECT *, NOT coalesce(starts_with(reasoning, '[fallback:tit_for_tat]'), false) AS chosen
    FROM silver_rounds JOIN run_manifests USING (run_id)
    WHERE starts_with(player, 'llm_') AND ollama_model IS NOT NULL
)
SELECT ollama_model AS model, player, count(DISTINCT run_id) AS n_runs, count(*) AS n_moves,
       count(*) FILTER (NOT chosen) AS n_fallbacks,
       avg(cooperated::INT) FILTER (chosen) AS coop_rate,
       count(*) FILTER (chosen AND prev_opponent_action = 'D') AS betrayal_responses,
       avg(cooperated::INT) FILTER (chosen AND prev_opponent_action = 'D') AS forgiveness_rate
FROM moves GROUP BY ALL
