-- The drift of three players in the runs with a temptation of 5.
SELECT * FROM behavioral_drift
WHERE player IN ('grim_trigger', 'joss', 'tit_for_tat')
  AND run_id IN (SELECT run_id FROM run_manifests WHERE payoff_temptation = 5)
