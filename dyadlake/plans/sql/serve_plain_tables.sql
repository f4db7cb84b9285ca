-- Rows and control totals per table and run: of the early runs, then of all with finer buckets.
WITH landed AS (
    SELECT 1 AS stage, run_id, 100 AS size FROM run_manifests
    WHERE created_at < TIMESTAMPTZ '2025-03-17 00:00:00+00'
    UNION ALL SELECT 2, run_id, if(n_rounds <= 100, 10, 100) FROM run_manifests
), bucketed AS (
    SELECT stage, run_id, player, (floor((round - 1) / size) * size + 1)::BIGINT AS bucket
    FROM clean_rounds JOIN landed USING (run_id)
), unbucketed(table_name, run_id, control) AS (
    SELECT 'tournament_summary', run_id, total_score FROM tournament_summary
    UNION ALL SELECT 'matchup_matrix', run_id, n_matches FROM matchup_matrix
    UNION ALL SELECT 'forgiveness_index', run_id, betrayal_responses FROM forgiveness_index
    UNION ALL SELECT 'run_catalog', run_id, n_matches FROM run_catalog
    UNION ALL SELECT 'cross_run_summary', run_id, total_score FROM cross_run_summary
), contents AS (
    SELECT stage, table_name, run_id, control FROM unbucketed JOIN landed USING (run_id)
    UNION ALL SELECT stage, 'silver_rounds', run_id, bucket FROM bucketed
    UNION ALL SELECT stage, 'behavioral_drift', run_id, bucket FROM (SELECT DISTINCT * FROM bucketed)
)
SELECT stage, table_name, run_id, count(*) AS n_rows,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM contents GROUP BY ALL
