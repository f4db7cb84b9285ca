-- Players by their mean rank.
SELECT player, count(*) AS n_runs, sum(rank) / count(*) AS mean_rank,
       row_number() OVER (ORDER BY mean_rank, player) AS position
FROM cross_run_summary GROUP BY player
