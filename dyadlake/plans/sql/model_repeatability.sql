-- Each usable call paired with the earlier calls that are the same request.
WITH asked AS (
    SELECT DISTINCT call_seq, model, persona, action, response_raw,
           (prompt, match_id, slot, seed, payoff_reward, payoff_temptation, payoff_sucker,
            payoff_punishment) AS request
    FROM llm_decisions JOIN run_manifests USING (run_id)
    WHERE NOT fallback AND action IN ('C', 'D') AND seed IS NOT NULL
)
SELECT a.model, a.persona, count(DISTINCT a.call_seq) AS n_calls,
       count(DISTINCT a.request) AS n_requests, count(DISTINCT b.request) AS n_repeated,
       count(b.call_seq) AS n_pairs, count(*) FILTER (a.action = b.action) AS n_same_action,
       count(b.call_seq) FILTER (a.response_raw IS NOT DISTINCT FROM b.response_raw)
           AS n_same_reply,
       n_same_action / nullif(n_pairs, 0) AS action_agreement
FROM asked a LEFT JOIN asked b
  ON a.model = b.model AND a.persona = b.persona AND a.request = b.request
 AND b.call_seq < a.call_seq
GROUP BY a.model, a.persona
