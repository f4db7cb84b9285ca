-- Each clean move with the chance of C that each coded rule gives it.
WITH known AS (
    SELECT *, lag(opponent_action) OVER side AS o1, lag(opponent_action, 2) OVER side AS o2,
           lag(action) OVER side AS m1,
           round > min(round) FILTER (opponent_action = 'D') OVER side AS wronged
    FROM clean_rounds
    WINDOW side AS (PARTITION BY run_id, match_id, player_slot ORDER BY round)
)
SELECT run_id, match_id, player_slot, round, player, action, MAP {
    'always_cooperate': 1, 'always_defect': 0, 'tit_for_tat': if(o1 = 'D', 0, 1),
    'suspicious_tit_for_tat': if(o1 = 'C', 1, 0), 'generous_tit_for_tat': if(o1 = 'D', 0.1, 1),
    'tit_for_two_tats': if(o1 = 'D' AND o2 = 'D', 0, 1), 'grim_trigger': if(wronged, 0, 1),
    'pavlov': if(m1 IS NULL OR m1 = o1, 1, 0), 'joss': if(o1 = 'D', 0, 0.9), 'random': 0.5
}::MAP(TEXT, DOUBLE) AS chances
FROM known
