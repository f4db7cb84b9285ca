-- Each run's roster text and labels.
SELECT run_id, len(strategies)::INT AS n_players,
       coalesce(array_to_string(strategies, ' · '), '') AS roster_text,
       concat(run_id, ' · seed ', coalesce(seed::TEXT, 'null'), ' · ', n_rounds, ' rounds · T',
              payoff_temptation, '/R', payoff_reward, '/P', payoff_punishment, '/S', payoff_sucker,
              ' · ', n_players, ' players') AS long_label,
       concat('seed=', coalesce(seed::TEXT, 'null'), ' T=', payoff_temptation,
              ' [', right(run_id, 8), ']') AS short_label
FROM run_manifests
