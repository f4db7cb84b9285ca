-- Violations and squared error of every rule for every player.
WITH judged AS (
    SELECT player, (action = 'C')::INT AS y, unnest(map_keys(chances)) AS rule,
           unnest(map_values(chances)) AS p
    FROM rule_chances
)
SELECT player, rule, count(*) AS n_moves, count(*) FILTER (abs(p - y) = 1) AS n_violations,
       avg((p - y) ** 2) AS mean_squared_error
FROM judged GROUP BY ALL
