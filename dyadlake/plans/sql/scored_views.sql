-- Each clean live move of a run with a manifest, with its points.
SELECT move_views.*,
       CASE action || opponent_action
           WHEN 'CC' THEN payoff_reward WHEN 'DC' THEN payoff_temptation
           WHEN 'CD' THEN payoff_sucker ELSE payoff_punishment END AS payoff
FROM move_views JOIN run_manifests USING (run_id)
