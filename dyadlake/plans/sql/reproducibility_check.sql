-- Each rerun's moves against those of the first run like it.
WITH reruns AS (
    SELECT run_id AS rerun, min(run_id) OVER (
        PARTITION BY seed, strategies, n_rounds, include_self_play,
                     payoff_reward, payoff_temptation, payoff_sucker, payoff_punishment) AS baseline
    FROM run_manifests
    WHERE seed IS NOT NULL AND run_id IN (SELECT run_id FROM clean_rounds)
      AND len([name FOR name IN strategies IF starts_with(name, 'llm_')]) = 0
    QUALIFY rerun <> baseline
), paired AS (
    SELECT rerun, baseline, match_id, round, a.action <> b.action AS differs
    FROM (SELECT * FROM reruns JOIN clean_rounds ON run_id = rerun) a
    FULL JOIN (SELECT * FROM reruns JOIN clean_rounds ON run_id = baseline) b
    USING (rerun, baseline, match_id, player_slot, round)
)
SELECT rerun AS run_id, baseline AS baseline_run_id, count(differs) AS n_shared,
       count(*) FILTER (differs) AS n_different, count(*) - count(differs) AS n_unshared,
       min(match_id) FILTER (differs) AS first_match_id,
       first(round ORDER BY match_id, round) FILTER (differs) AS first_round,
       n_shared > 0 AND n_different = 0 AS reproduced
FROM paired GROUP BY rerun, baseline
