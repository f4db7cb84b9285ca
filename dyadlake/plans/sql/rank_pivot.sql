-- Each player's labelled ranks in time order.
SELECT player, count(*) AS n_runs, list(short_label ORDER BY created_at, run_id) AS labels,
       list(rank ORDER BY created_at, run_id) AS ranks
FROM cross_run_summary JOIN run_labels USING (run_id) GROUP BY player
