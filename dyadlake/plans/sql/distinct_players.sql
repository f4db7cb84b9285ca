-- The sorted players of each run.
SELECT run_id, list_sort(list(DISTINCT player)) AS players, count(DISTINCT player)::INT AS n_players
FROM clean_rounds GROUP BY run_id
