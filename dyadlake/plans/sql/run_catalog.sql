-- Every manifest; version 1 knows nothing of model players.
SELECT * REPLACE (if(engine_version = 1, NULL, llm_n_rounds) AS llm_n_rounds,
                  if(engine_version = 1, NULL, ollama_model) AS ollama_model)
FROM run_manifests
