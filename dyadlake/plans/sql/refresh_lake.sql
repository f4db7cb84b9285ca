-- Each run's rows in Silver and Gold, and its winners.
SELECT run_id, if(created_at < TIMESTAMPTZ '2025-03-17 00:00:00+00', 1, 2) AS enriched_in,
       (SELECT count(*) FROM clean_rounds WHERE run_id = m.run_id) AS silver_rows,
       (SELECT count(*) FROM tournament_summary WHERE run_id = m.run_id) AS n_players,
       (SELECT count(*) FROM matchup_matrix WHERE run_id = m.run_id) AS n_matchups,
       (SELECT count(*) FROM behavioral_drift WHERE run_id = m.run_id) AS n_drift_rows,
       coalesce((SELECT list(player ORDER BY player) FROM tournament_summary
                 WHERE run_id = m.run_id AND rank = 1), []) AS winners,
       (SELECT max(total_score) FROM tournament_summary
        WHERE run_id = m.run_id AND rank = 1) AS top_score
FROM run_manifests m
