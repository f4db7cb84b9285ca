-- An overview of the early runs, and then of all.
WITH landed AS (
    SELECT 1 AS stage, run_id FROM run_manifests
    WHERE created_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
    UNION ALL SELECT 2, run_id FROM run_manifests
)
SELECT stage, run_id,
       (SELECT count(*) FROM match_rounds WHERE run_id = r.run_id) AS bronze_rows,
       (SELECT count(*) FROM clean_rounds WHERE run_id = r.run_id) AS silver_rows,
       (SELECT first(player ORDER BY rank, player) FROM cross_run_summary
        WHERE run_id = r.run_id) AS top_scorer,
       (SELECT first(player ORDER BY wins DESC, player) FROM tournament_summary
        WHERE run_id = r.run_id) AS most_wins,
       (SELECT first(player ORDER BY forgiveness_rate DESC, player) FROM forgiveness_index
        WHERE run_id = r.run_id AND forgiveness_rate IS NOT NULL) AS most_forgiving
FROM landed r
