-- Every Gold row's position in its table's presentation order.
SELECT 'tournament_summary' AS table_name,
       row_number() OVER (ORDER BY run_id, rank, player) AS position,
       run_id, player, NULL::TEXT AS opponent, NULL::INT AS round_bucket
FROM tournament_summary
UNION ALL
SELECT 'matchup_matrix', row_number() OVER (ORDER BY run_id, player, opponent),
       run_id, player, opponent, NULL
FROM matchup_matrix
UNION ALL
SELECT 'behavioral_drift', row_number() OVER (ORDER BY run_id, player, round_bucket),
       run_id, player, NULL, round_bucket
FROM behavioral_drift
UNION ALL
SELECT 'forgiveness_index',
       row_number() OVER (ORDER BY run_id, forgiveness_rate DESC NULLS LAST, player),
       run_id, player, NULL, NULL
FROM forgiveness_index
UNION ALL
SELECT 'run_catalog', row_number() OVER (ORDER BY created_at, run_id), run_id, NULL, NULL, NULL
FROM run_catalog
UNION ALL
SELECT 'cross_run_summary', row_number() OVER (ORDER BY player, created_at, run_id),
       run_id, player, NULL, NULL
FROM cross_run_summary
