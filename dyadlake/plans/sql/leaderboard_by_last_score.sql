-- Ranks by greatest and by last running score.
WITH ends AS (
    SELECT run_id, match_id, player_slot, arg_max(cumulative_score, round) AS last_score
    FROM clean_rounds WHERE cumulative_score IS NOT NULL GROUP BY ALL
), totals AS (
    SELECT run_id, player, sum(last_score)::BIGINT AS total_by_last,
           rank() OVER (
               PARTITION BY run_id ORDER BY sum(last_score) DESC NULLS LAST) AS rank_by_last
    FROM match_results LEFT JOIN ends USING (run_id, match_id, player_slot)
    GROUP BY run_id, player
)
SELECT run_id, player, total_score AS total_by_max, total_by_last, rank AS rank_by_max,
       rank_by_last, rank <> rank_by_last AS rank_changed
FROM tournament_summary JOIN totals USING (run_id, player)
