-- Each pairing under other payoffs against the classic ones.
WITH pools AS (
    SELECT player, opponent, payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment,
           count(*) AS n_sides, sum(final_score) / sum(r.n_rounds) AS score_per_round,
           (payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment)
               = (3, 5, 0, 1) AS classic
    FROM match_results r JOIN run_manifests USING (run_id)
    WHERE final_score IS NOT NULL GROUP BY ALL
)
SELECT p.* EXCLUDE (classic), b.score_per_round AS baseline_score_per_round,
       p.score_per_round >= p.payoff_reward AS pays_off,
       pays_off <> (b.score_per_round >= 3) AS flipped
FROM pools p JOIN pools b USING (player, opponent) WHERE b.classic AND NOT p.classic
