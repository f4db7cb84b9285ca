-- Four metrics per player and run, with the run's step in the player's series.
WITH steps AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY created_at, run_id) AS step
    FROM cross_run_summary JOIN run_labels USING (run_id)
)
SELECT player, unnest(['rank', 'avg_score_per_round', 'coop_rate', 'total_score']) AS metric,
       run_id, long_label AS label, created_at, step,
       unnest([rank, avg_score_per_round, coop_rate, total_score]::DOUBLE[]) AS value
FROM steps
