-- Whether each run's payoffs make a repeated dilemma.
SELECT run_id, COLUMNS('^payoff_'),
       CASE WHEN payoff_temptation <= payoff_reward OR payoff_reward <= payoff_punishment
                 OR payoff_punishment <= payoff_sucker THEN 'wrong_order'
            WHEN 2 * payoff_reward <= payoff_temptation + payoff_sucker THEN 'greed_trap'
            ELSE 'valid' END AS regime
FROM run_manifests
