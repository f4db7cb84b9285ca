-- Each check over the runs that have landed, and over those that a refresh had to look at.
WITH drift AS (
    SELECT run_id, size, floor((round - 1) / size) * size + 1 AS round_bucket,
           avg((action = 'C')::INT) AS coop_rate,
           avg((action || opponent_action = 'CC')::INT) AS mutual_coop_rate
    FROM (SELECT *, unnest([10, 100]) AS size FROM clean_rounds)
    GROUP BY run_id, size, player, round_bucket
), verdicts(table_name, run_id, size, checks) AS (
    SELECT 'tournament_summary', run_id, NULL, [
        ('run_id', 'not_null', run_id IS NULL), ('player', 'not_null', player IS NULL),
        ('total_score', 'not_null', total_score IS NULL),
        ('coop_rate', 'not_null', coop_rate IS NULL), ('rank', 'not_null', rank IS NULL),
        ('coop_rate', 'is_rate', coop_rate NOT BETWEEN 0 AND 1)]
    FROM tournament_summary
    UNION ALL SELECT 'matchup_matrix', run_id, NULL, [
        ('run_id', 'not_null', run_id IS NULL), ('player', 'not_null', player IS NULL),
        ('opponent', 'not_null', opponent IS NULL),
        ('player_coop_rate', 'is_rate', player_coop_rate NOT BETWEEN 0 AND 1)]
    FROM matchup_matrix
    UNION ALL SELECT 'behavioral_drift', run_id, size, [
        ('round_bucket', 'not_null', round_bucket IS NULL),
        ('coop_rate', 'not_null', coop_rate IS NULL),
        ('coop_rate', 'is_rate', coop_rate NOT BETWEEN 0 AND 1),
        ('mutual_coop_rate', 'is_rate', mutual_coop_rate NOT BETWEEN 0 AND 1)]
    FROM drift
    UNION ALL SELECT 'forgiveness_index', run_id, NULL, [
        ('betrayal_responses', 'not_null', betrayal_responses IS NULL),
        ('forgiveness_rate', 'is_rate', forgiveness_rate NOT BETWEEN 0 AND 1)]
    FROM forgiveness_index
    UNION ALL SELECT 'run_catalog', run_id, NULL, [
        ('run_id', 'not_null', run_id IS NULL), ('seed', 'not_null', seed IS NULL),
        ('created_at', 'not_null', created_at IS NULL),
        ('run_id', 'unique', row_number() OVER (PARTITION BY run_id) = 2)]
    FROM run_catalog
    UNION ALL SELECT 'cross_run_summary', run_id, NULL, [
        ('run_id', 'not_null', run_id IS NULL), ('player', 'not_null', player IS NULL),
        ('rank', 'not_null', rank IS NULL),
        ('coop_rate', 'is_rate', coop_rate NOT BETWEEN 0 AND 1)]
    FROM cross_run_summary
), landed AS (
    SELECT refresh, run_id, [true, NOT early, n_rounds <= 100, false][refresh] AS checked,
           if(refresh > 2 AND n_rounds <= 100, 10, 100) AS bucket_size
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS refresh,
                 created_at < TIMESTAMPTZ '2025-03-17 00:00:00+00' AS early
          FROM run_manifests)
    WHERE early OR refresh > 1
)
SELECT refresh, table_name, found[1] AS column_name, found[2] AS check_name, count(*) AS n_rows,
       count(*) FILTER (found[3]) AS n_failures, n_failures = 0 AS passed,
       count(*) FILTER (checked) AS n_rows_checked,
       count(DISTINCT run_id) FILTER (found[3]) AS n_failing_runs,
       min(run_id) FILTER (found[3]) AS first_failing_run
FROM (SELECT *, unnest(checks) AS found FROM verdicts) JOIN landed USING (run_id)
WHERE size IS NULL OR size = bucket_size
GROUP BY refresh, table_name, column_name, check_name
