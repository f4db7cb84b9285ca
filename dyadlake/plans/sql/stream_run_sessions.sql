-- Bursts of moves parted by more than five minutes.
WITH gaps AS (
    SELECT *, epoch_us(played_at) - lag(epoch_us(played_at)) OVER (
        PARTITION BY run_id ORDER BY played_at) AS silence
    FROM (SELECT DISTINCT move_seq, run_id, match_id, played_at FROM move_log)
), numbered AS (
    SELECT *, count(*) FILTER (silence > 300000000) OVER (
        PARTITION BY run_id ORDER BY played_at) AS burst
    FROM gaps
)
SELECT run_id, min(played_at) AS session_start, max(played_at) AS session_end, count(*) AS n_rows,
       count(DISTINCT match_id) AS n_matches
FROM numbered GROUP BY run_id, burst
