-- The runs that no attempt finished, with their Silver rows.
WITH pending AS (
    SELECT run_id FROM match_rounds
    EXCEPT SELECT run_id FROM silver_attempts WHERE finished_at IS NOT NULL
)
SELECT run_id, row_number() OVER (ORDER BY run_id) AS position,
       run_id IN (SELECT run_id FROM silver_attempts) AS redone, count(round) AS n_rows,
       count(*) FILTER (forgave) AS n_forgave, count(*) FILTER (retaliated) AS n_retaliated,
       avg(rolling_coop_rate) AS mean_rolling_coop_rate
FROM pending LEFT JOIN silver_rounds USING (run_id) GROUP BY run_id
