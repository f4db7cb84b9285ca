-- Answers to a defection per run and player.
SELECT run_id, player,
       count(*) FILTER (prev_opponent_action = 'D' AND action = 'C') AS forgiveness_events,
       count(*) FILTER (prev_opponent_action = 'D' AND action = 'D') AS retaliation_events,
       count(*) FILTER (prev_opponent_action = 'D') AS betrayal_responses,
       avg((action = 'C')::INT) FILTER (prev_opponent_action = 'D') AS forgiveness_rate
FROM silver_rounds GROUP BY ALL
