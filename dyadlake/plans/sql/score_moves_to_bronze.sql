-- One scored row per live match and round.
WITH coded AS (
    SELECT *, if(action_a IN ('C', 'D') AND action_b IN ('C', 'D'),
                 action_a || action_b, NULL) AS moves
    FROM move_log JOIN run_manifests USING (run_id) WHERE round IS NOT NULL
), scored AS (
    SELECT *,
           CASE moves WHEN 'CC' THEN payoff_reward WHEN 'DD' THEN payoff_punishment
                      WHEN 'DC' THEN payoff_temptation WHEN 'CD' THEN payoff_sucker END AS a,
           CASE moves WHEN 'CC' THEN payoff_reward WHEN 'DD' THEN payoff_punishment
                      WHEN 'CD' THEN payoff_temptation WHEN 'DC' THEN payoff_sucker END AS b
    FROM coded
    QUALIFY row_number() OVER (
        PARTITION BY run_id, match_id, round ORDER BY moves IS NULL, move_seq) = 1
)
SELECT run_id, match_id, player_a, player_b, round, action_a, action_b,
       a::INT AS payoff_a, b::INT AS payoff_b,
       coalesce(sum(a) OVER game, 0)::BIGINT AS cumulative_a,
       coalesce(sum(b) OVER game, 0)::BIGINT AS cumulative_b, reasoning_a, reasoning_b
FROM scored
WINDOW game AS (PARTITION BY run_id, match_id ORDER BY round)
