-- Each live run's leaderboard.
WITH running AS (
    SELECT *, sum(payoff) OVER (PARTITION BY run_id, match_id, slot ORDER BY round) AS total
    FROM scored_views
), sides AS (
    SELECT run_id, match_id, slot, arg_min(player, round) AS player, max(total) AS score,
           count(*) AS n, avg((action = 'C')::INT) AS coop_rate
    FROM running GROUP BY run_id, match_id, slot
), margins AS (
    SELECT *, 2 * score - sum(score) OVER (PARTITION BY run_id, match_id) AS margin FROM sides
)
SELECT run_id, player, count(*) AS n_matches, sum(score)::BIGINT AS total_score,
       avg(score / n) AS avg_score_per_round, avg(coop_rate) AS coop_rate,
       count(*) FILTER (margin > 0) AS wins, count(*) FILTER (margin < 0) AS losses,
       count(*) FILTER (margin = 0) AS draws, wins / nullif(losses, 0) AS win_loss_ratio,
       rank() OVER (PARTITION BY run_id ORDER BY sum(score) DESC) AS rank
FROM margins GROUP BY run_id, player
