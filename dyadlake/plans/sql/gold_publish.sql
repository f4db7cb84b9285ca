-- Size and control total of each Gold table.
WITH names(table_name) AS (
    VALUES ('tournament_summary'), ('matchup_matrix'), ('behavioral_drift'),
           ('forgiveness_index'), ('run_catalog'), ('cross_run_summary')
), contents(table_name, run_id, player, control) AS (
    SELECT 'tournament_summary', run_id, player, total_score FROM tournament_summary
    UNION ALL SELECT 'matchup_matrix', run_id, player, n_matches FROM matchup_matrix
    UNION ALL SELECT 'behavioral_drift', run_id, player, n_observations FROM behavioral_drift
    UNION ALL SELECT 'forgiveness_index', run_id, player, betrayal_responses FROM forgiveness_index
    UNION ALL SELECT 'run_catalog', run_id, NULL, n_matches FROM run_catalog
    UNION ALL SELECT 'cross_run_summary', run_id, player, total_score FROM cross_run_summary
)
SELECT table_name, count(run_id) AS n_rows, count(DISTINCT run_id) AS n_runs,
       if(table_name = 'run_catalog', NULL, count(DISTINCT player)) AS n_players,
       coalesce(sum(control), 0)::BIGINT AS control_total
FROM names LEFT JOIN contents USING (table_name) GROUP BY table_name
