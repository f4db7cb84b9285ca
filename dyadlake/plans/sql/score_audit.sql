-- Wrong payoffs, wrong totals and missing totals.
WITH moves AS (
    SELECT c.*,
           CASE c.action || c.opponent_action
               WHEN 'CC' THEN payoff_reward WHEN 'DC' THEN payoff_temptation
               WHEN 'CD' THEN payoff_sucker ELSE payoff_punishment END AS due_payoff,
           c.payoff + if(c.round = 1, 0, p.cumulative_score) AS due_total
    FROM clean_rounds c JOIN run_manifests USING (run_id)
    LEFT JOIN clean_rounds p ON (p.run_id, p.match_id, p.player_slot, p.round + 1)
                              = (c.run_id, c.match_id, c.player_slot, c.round)
)
SELECT run_id, match_id, player_slot, round, 'payoff' AS problem, payoff::BIGINT AS logged,
       due_payoff AS expected
FROM moves WHERE payoff <> due_payoff
UNION ALL
SELECT run_id, match_id, player_slot, round, 'total', cumulative_score, due_total
FROM moves WHERE cumulative_score <> due_total
UNION ALL
SELECT run_id, match_id, player_slot, round, 'no_total', NULL, NULL
FROM moves WHERE cumulative_score IS NULL
