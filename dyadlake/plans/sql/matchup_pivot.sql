-- Score and cooperation with one column per coded opponent.
WITH cells AS (
    SELECT run_id, player, opponent, unnest(['player_score', 'player_coop_rate']) AS metric,
           unnest([player_score, player_coop_rate]) AS value
    FROM matchup_matrix
)
SELECT run_id, player, metric,
       max(value) FILTER (opponent = 'always_cooperate') AS vs_always_cooperate,
       max(value) FILTER (opponent = 'always_defect') AS vs_always_defect,
       max(value) FILTER (opponent = 'tit_for_tat') AS vs_tit_for_tat,
       max(value) FILTER (opponent = 'suspicious_tit_for_tat') AS vs_suspicious_tit_for_tat,
       max(value) FILTER (opponent = 'generous_tit_for_tat') AS vs_generous_tit_for_tat,
       max(value) FILTER (opponent = 'tit_for_two_tats') AS vs_tit_for_two_tats,
       max(value) FILTER (opponent = 'grim_trigger') AS vs_grim_trigger,
       max(value) FILTER (opponent = 'pavlov') AS vs_pavlov,
       max(value) FILTER (opponent = 'joss') AS vs_joss,
       max(value) FILTER (opponent = 'random') AS vs_random,
       avg(value) FILTER (opponent NOT IN (
           'always_cooperate', 'always_defect', 'tit_for_tat', 'suspicious_tit_for_tat',
           'generous_tit_for_tat', 'tit_for_two_tats', 'grim_trigger', 'pavlov', 'joss', 'random'
       )) AS vs_others
FROM cells GROUP BY run_id, player, metric
