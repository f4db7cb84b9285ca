-- Mean scores and cooperation per run, player and opponent.
SELECT run_id, player, opponent, count(*) AS n_matches,
       sum(final_score) / count(final_score) AS player_score,
       sum(opponent_final_score) / count(opponent_final_score) AS opponent_score,
       sum(coop_rate) / count(*) AS player_coop_rate
FROM match_results GROUP BY ALL
