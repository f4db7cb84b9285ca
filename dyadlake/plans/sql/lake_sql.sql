-- Each winner's rows in Bronze and Silver.
SELECT run_id, player, seed, total_score,
       (SELECT count(*) FROM match_rounds
        WHERE run_id = t.run_id AND t.player IN (player_a, player_b)) AS bronze_rows,
       (SELECT count(*) FROM clean_rounds
        WHERE run_id = t.run_id AND player = t.player) AS silver_rows,
       (SELECT count(*) FROM clean_rounds
        WHERE run_id = t.run_id AND player = t.player AND action = 'D') AS silver_defections
FROM tournament_summary t LEFT JOIN run_manifests USING (run_id)
WHERE rank = 1
