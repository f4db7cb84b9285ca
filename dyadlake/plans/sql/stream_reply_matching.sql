-- Each model move with its replies of the next ten minutes.
WITH moves AS (
    SELECT DISTINCT move_seq, run_id, match_id, round, played_at, unnest(['a', 'b']) AS slot,
           unnest([player_a, player_b]) AS player
    FROM move_log WHERE round IS NOT NULL
)
SELECT move_seq, m.slot, m.run_id, m.match_id, m.round, count(DISTINCT reply_seq) AS n_replies,
       first(reply_seq ORDER BY replied_at, reply_seq) AS first_reply_seq,
       min(replied_at) AS first_replied_at
FROM moves m LEFT JOIN model_replies r
  ON (r.run_id, r.match_id, r.slot, r.round) = (m.run_id, m.match_id, m.slot, m.round)
 AND epoch_us(replied_at) - epoch_us(played_at) BETWEEN 0 AND 600000000
WHERE starts_with(player, 'llm_') GROUP BY ALL
