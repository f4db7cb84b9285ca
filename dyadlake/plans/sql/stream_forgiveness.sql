-- Answers to a defection per live run and player.
SELECT run_id, player, count(*) FILTER (o1 = 'D' AND action = 'C') AS forgiveness_events,
       count(*) FILTER (o1 = 'D' AND action = 'D') AS retaliation_events,
       avg((action = 'C')::INT) FILTER (o1 = 'D') AS forgiveness_rate
FROM (SELECT *, lag(opponent_action) OVER (PARTITION BY run_id, match_id, slot ORDER BY round) AS o1
      FROM move_views)
GROUP BY run_id, player
