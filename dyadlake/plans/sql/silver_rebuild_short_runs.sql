-- Buckets of 10 rounds for short runs and of 100 for the rest.
WITH sized AS (
    SELECT *, if(n_rounds <= 100, 10, 100) AS bucket_size
    FROM clean_rounds LEFT JOIN run_manifests USING (run_id)
)
SELECT run_id, (floor((round - 1) / bucket_size) * bucket_size + 1)::INT AS round_bucket,
       bucket_size, count(*) AS n_rows, avg((action = 'C')::INT) AS coop_rate
FROM sized GROUP BY ALL
