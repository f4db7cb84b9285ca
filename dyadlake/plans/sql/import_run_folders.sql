-- Each archived match of a run with a manifest: its rows, usable lines, clean views and points.
WITH files AS (
    SELECT *, regexp_extract(path, 'run_id=([^/]+)', 1) AS run_id,
           try_cast(regexp_extract(path, 'match_id=([^/]+)', 1) AS BIGINT) AS match_id,
           regexp_replace(path, '/run_id=[A-Za-z0-9-]+(/match_id=[0-9]{1,18})?/', '/') AS shape
    FROM archive_files WHERE shape != path
), runs AS (
    SELECT run_id, manifest.created_at, manifest.engine_version, manifest.ollama_model FROM files
    WHERE shape = 'bronze/manifests/manifest.parquet' AND match_id IS NULL AND manifest IS NOT NULL
), logged AS (
    SELECT run_id, match_id, path, generate_subscripts(rounds, 1) AS position, unnest(rounds) AS r
    FROM files WHERE regexp_full_match(shape, 'bronze/rounds/[A-Za-z0-9-]+\.parquet')
), kept AS (
    SELECT * FROM (SELECT *, unnest(['a', 'b']) AS slot, unnest([r.payoff_a, r.payoff_b]) AS payoff
                   FROM logged)
    WHERE r.action_a IN ('C', 'D') AND r.action_b IN ('C', 'D') AND r.round IS NOT NULL
      AND payoff IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, match_id, slot, r.round ORDER BY path, position) = 1
), objects AS (
    SELECT run_id, match_id, try_cast(unnest(lines) AS JSON) AS o
    FROM files WHERE shape = 'bronze/llm_raw/decisions.jsonl'
), usable AS (
    SELECT * FROM objects
    WHERE (o ->> 'slot') IN ('a', 'b') AND (o ->> 'action') IN ('C', 'D')
      AND json_type(o, 'round') LIKE '%INT' AND try_cast(o ->> 'round' AS INT) IS NOT NULL
      AND coalesce(json_type(o, 'fallback'), 'NULL') IN ('NULL', 'BOOLEAN')
      AND coalesce(json_type(o, 'latency_ms'), 'NULL') IN ('NULL', 'DOUBLE', 'BIGINT', 'UBIGINT')
      AND list_has_all(['NULL', 'VARCHAR'],
                       json_type(o, ['model', 'persona', 'prompt', 'response_raw', 'reasoning']))
), facts(run_id, match_id, kind, payoff) AS (
    SELECT run_id, match_id, slot, payoff FROM kept
    UNION ALL SELECT run_id, match_id, 'row', 0 FROM logged WHERE r IS NOT NULL
    UNION ALL SELECT run_id, match_id, 'call', 0 FROM usable
)
SELECT run_id, match_id, created_at, engine_version, ollama_model,
       count(*) FILTER (kind = 'row') AS n_rows, count(*) FILTER (kind = 'call') AS n_calls,
       count(*) FILTER (kind IN ('a', 'b')) AS n_clean,
       sum(if(kind = 'a', payoff, 0))::BIGINT AS points_a,
       sum(if(kind = 'b', payoff, 0))::BIGINT AS points_b
FROM facts JOIN runs USING (run_id) WHERE match_id IS NOT NULL GROUP BY ALL
