-- Each call's prompt against the text of its side's earlier rounds, with and without the last.
WITH histories AS (
    SELECT call_seq, c.run_id, c.match_id, slot, c.round, prompt,
           coalesce(string_agg(r.action, '' ORDER BY r.round), '') AS all_own,
           coalesce(string_agg(opponent_action, '' ORDER BY r.round), '') AS all_theirs
    FROM (SELECT DISTINCT * FROM llm_decisions) c
    LEFT JOIN clean_rounds r
      ON (r.run_id, r.match_id, player_slot) = (c.run_id, c.match_id, slot)
     AND r.round >= 1 AND r.round < c.round
    GROUP BY call_seq, c.run_id, c.match_id, slot, c.round, prompt
), texts AS (
    SELECT *, length(all_own) + 1 = round AS verifiable, [
        if(n <= 0, 'Turn 1. The other side is a stranger. Answer as JSON.', concat_ws(
            chr(10), format('Turn {}.', round), 'Seen lately: ' || right(left(all_theirs, n), 10),
            format('Share of C: them {}%, you {}%.',
                   round_even(length(replace(left(all_theirs, n), 'D', '')) / n * 100, 0)::INT,
                   round_even(length(replace(left(all_own, n), 'D', '')) / n * 100, 0)::INT),
            format('Turn before: you {}, them {}.', all_own[n], all_theirs[n]), 'Answer as JSON.'))
        FOR n IN [length(all_own), length(all_own) - 1]] AS text
    FROM histories
)
SELECT call_seq, run_id, match_id, slot, round,
       CASE WHEN NOT verifiable THEN 'unverifiable' WHEN prompt = text[1] THEN 'ok'
            WHEN prompt = text[2] THEN 'stale' ELSE 'wrong' END AS status,
       if(verifiable, text[1], NULL) AS expected_prompt
FROM texts
