-- Silver per player, for the runs that have a manifest.
SELECT run_id, player, count(*) AS n_rows, count(*) FILTER (cooperated) AS n_cooperated,
       count(*) FILTER (forgave) AS n_forgave, count(*) FILTER (retaliated) AS n_retaliated,
       avg(rolling_coop_rate) AS mean_rolling_coop_rate
FROM silver_rounds WHERE run_id IN (SELECT run_id FROM run_manifests) GROUP BY ALL
