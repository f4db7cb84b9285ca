-- What each run holds after the second load, before and after that load is enriched.
WITH loads AS (
    SELECT run_id, 1 AS rounds_load, count(DISTINCT match_id) AS matches, count(*) AS n_rows,
           (SELECT count(*) FROM clean_rounds WHERE run_id = r.run_id) AS n_clean
    FROM match_rounds r GROUP BY run_id
    UNION ALL
    SELECT run_id, 2, count(DISTINCT match_id), count(*), 2 * count(payoff_a)
    FROM score_moves_to_bronze WHERE run_id NOT IN (SELECT run_id FROM match_rounds) GROUP BY run_id
)
SELECT report, run_id, rounds_load, coalesce(matches, 0) AS n_matches,
       coalesce(n_rows, 0) AS bronze_rows,
       (SELECT count(DISTINCT call_seq) FROM llm_decisions WHERE run_id = m.run_id)
           AS n_llm_decisions,
       if(rounds_load <= report, n_clean, 0) AS silver_rows,
       coalesce(rounds_load > report, false) AS pending
FROM (SELECT run_id, unnest([1, 2]) AS report FROM run_manifests) m LEFT JOIN loads USING (run_id)
