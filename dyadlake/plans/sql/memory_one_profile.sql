-- Cooperation after each previous outcome.
SELECT run_id, player,
       count(*) FILTER (context = 'CC') AS n_cc, count(*) FILTER (context = 'CD') AS n_cd,
       count(*) FILTER (context = 'DC') AS n_dc, count(*) FILTER (context = 'DD') AS n_dd,
       avg(c) FILTER (context = 'CC') AS p_cc, avg(c) FILTER (context = 'CD') AS p_cd,
       avg(c) FILTER (context = 'DC') AS p_dc, avg(c) FILTER (context = 'DD') AS p_dd
FROM (SELECT *, prev_action || prev_opponent_action AS context, cooperated::INT AS c
      FROM silver_rounds)
GROUP BY run_id, player
