-- Stretches of at least five failed calls.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY called_at, call_seq) AS place,
           row_number() OVER (PARTITION BY run_id, fallback ORDER BY called_at, call_seq) AS alike,
           count(*) OVER (PARTITION BY run_id) AS n_run_calls
    FROM (SELECT DISTINCT * FROM llm_decisions)
)
SELECT run_id, arg_min(call_seq, place) AS first_call_seq, min(called_at) AS started_at,
       max(called_at) AS ended_at, count(*) AS n_calls, count(DISTINCT match_id) AS n_matches,
       count(*) - count(response_raw) AS n_no_reply, max(place) < max(n_run_calls) AS recovered
FROM numbered WHERE fallback GROUP BY run_id, place - alike HAVING count(*) >= 5
