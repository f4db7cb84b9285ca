-- Each clean live move from both slots.
SELECT run_id, match_id, round, 'a' AS slot, player_a AS player, action_a AS action,
       action_b AS opponent_action
FROM clean_moves
UNION ALL
SELECT run_id, match_id, round, 'b', player_b, action_b, action_a
FROM clean_moves
