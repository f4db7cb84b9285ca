-- The failures of each declared check.
WITH findings(table_name, n_rows, checks) AS (
    SELECT 'tournament_summary', count(*), [
        ('run_id', 'not_null', count(*) - count(run_id)),
        ('player', 'not_null', count(*) - count(player)),
        ('total_score', 'not_null', count(*) - count(total_score)),
        ('coop_rate', 'not_null', count(*) - count(coop_rate)),
        ('rank', 'not_null', count(*) - count(rank)),
        ('coop_rate', 'is_rate', count(*) FILTER (coop_rate NOT BETWEEN 0 AND 1))]
    FROM tournament_summary
    UNION ALL SELECT 'matchup_matrix', count(*), [
        ('run_id', 'not_null', count(*) - count(run_id)),
        ('player', 'not_null', count(*) - count(player)),
        ('opponent', 'not_null', count(*) - count(opponent)),
        ('player_coop_rate', 'is_rate', count(*) FILTER (player_coop_rate NOT BETWEEN 0 AND 1))]
    FROM matchup_matrix
    UNION ALL SELECT 'behavioral_drift', count(*), [
        ('round_bucket', 'not_null', count(*) - count(round_bucket)),
        ('coop_rate', 'not_null', count(*) - count(coop_rate)),
        ('coop_rate', 'is_rate', count(*) FILTER (coop_rate NOT BETWEEN 0 AND 1)),
        ('mutual_coop_rate', 'is_rate', count(*) FILTER (mutual_coop_rate NOT BETWEEN 0 AND 1))]
    FROM behavioral_drift
    UNION ALL SELECT 'forgiveness_index', count(*), [
        ('betrayal_responses', 'not_null', count(*) - count(betrayal_responses)),
        ('forgiveness_rate', 'is_rate', count(*) FILTER (forgiveness_rate NOT BETWEEN 0 AND 1))]
    FROM forgiveness_index
    UNION ALL SELECT 'run_catalog', count(*), [
        ('run_id', 'not_null', count(*) - count(run_id)),
        ('seed', 'not_null', count(*) - count(seed)),
        ('created_at', 'not_null', count(*) - count(created_at)),
        ('run_id', 'unique', count(DISTINCT run_id) FILTER (copies > 1))]
    FROM (SELECT *, count(*) OVER (PARTITION BY run_id) AS copies FROM run_catalog)
    UNION ALL SELECT 'cross_run_summary', count(*), [
        ('run_id', 'not_null', count(*) - count(run_id)),
        ('player', 'not_null', count(*) - count(player)),
        ('rank', 'not_null', count(*) - count(rank)),
        ('coop_rate', 'is_rate', count(*) FILTER (coop_rate NOT BETWEEN 0 AND 1))]
    FROM cross_run_summary
)
SELECT table_name, found[1] AS column_name, found[2] AS check_name, n_rows,
       found[3] AS n_failures, found[3] = 0 AS passed
FROM (SELECT table_name, n_rows, unnest(checks) AS found FROM findings)
