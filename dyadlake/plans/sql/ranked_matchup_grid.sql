-- Every ordered pair of a run's players, played or not.
WITH places AS (
    SELECT run_id, player,
           row_number() OVER (PARTITION BY run_id ORDER BY rank, player)::INT AS place
    FROM tournament_summary
)
SELECT p.run_id, p.player, o.player AS opponent, p.place AS row_position,
       o.place AS column_position, m.run_id IS NOT NULL AS played, player_score
FROM places p JOIN places o USING (run_id)
LEFT JOIN matchup_matrix m ON (m.run_id, m.player, m.opponent) = (p.run_id, p.player, o.player)
