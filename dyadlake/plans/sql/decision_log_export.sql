-- Each distinct call with its place in its match's log.
SELECT call_seq, run_id, match_id,
       row_number() OVER (PARTITION BY run_id, match_id ORDER BY slot, round, call_seq) AS line_no,
       * EXCLUDE (call_seq, run_id, match_id, called_at)
FROM (SELECT DISTINCT * FROM llm_decisions)
