-- Groups of runs that agree in every factor but one, whatever their seeds.
WITH settings AS (
    SELECT run_id, seed,
           [to_json([payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment]),
            to_json(strategies), to_json([n_rounds, if(has_model, llm_n_rounds, NULL)]),
            to_json([include_self_play]), to_json([if(has_model, ollama_model, NULL)])] AS choices
    FROM (SELECT *, list_bool_or([starts_with(name, 'llm_') FOR name IN strategies]) AS has_model
          FROM run_manifests)
), levels AS (
    SELECT i, choices[:i - 1] || choices[i + 1:] AS fixed, choices[i] AS level,
           min(run_id) AS first_run_id, count(*) AS n, count(DISTINCT seed) AS n_seeds
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS i FROM settings)
    GROUP BY ALL
)
SELECT ['payoffs', 'roster', 'horizon', 'self_play', 'model'][i] AS factor,
       min(first_run_id) AS group_id, count(*) AS n_levels, sum(n)::BIGINT AS n_runs,
       min(n_seeds) AS fewest_seeds, min(n_seeds) >= 3 AS replicated
FROM levels
GROUP BY i, fixed
HAVING count(*) >= 2
