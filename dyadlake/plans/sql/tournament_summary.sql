-- Each run's leaderboard.
WITH records AS (
    SELECT run_id, player, count(*) AS n_matches, sum(final_score)::BIGINT AS total_score,
           avg(final_score / n_rounds) AS avg_score_per_round, avg(coop_rate) AS coop_rate,
           count(*) FILTER (outcome = 'win') AS wins, count(*) FILTER (outcome = 'loss') AS losses,
           count(*) FILTER (outcome = 'draw') AS draws
    FROM match_results GROUP BY ALL
)
SELECT *, if(losses > 0, wins / losses, NULL) AS win_loss_ratio, rank() OVER standings AS rank
FROM records
WINDOW standings AS (PARTITION BY run_id ORDER BY total_score DESC NULLS LAST)
