-- Each persona's twenty terms most tied to defection.
WITH uses AS (
    SELECT DISTINCT call_seq, persona, action,
           lower(unnest(regexp_extract_all(reasoning, '\p{L}+'))) AS term
    FROM llm_decisions WHERE NOT fallback AND action IN ('C', 'D')
), counted AS (
    SELECT persona, term, count(*) AS n_decisions, count(*) FILTER (action = 'D') AS n_defections,
           n_defections / n_decisions AS defection_rate
    FROM uses GROUP BY persona, term HAVING n_decisions >= 5
)
SELECT persona, term,
       row_number() OVER (
           PARTITION BY persona ORDER BY defection_rate DESC, n_decisions DESC, term
       )::INT AS position,
       n_decisions, n_defections, defection_rate
FROM counted QUALIFY position <= 20
