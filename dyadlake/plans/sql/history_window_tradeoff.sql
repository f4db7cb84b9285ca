-- The prompts again with 3, 10, 40 and 100 recent moves: their sizes, and what they leave out.
WITH histories AS (
    SELECT run_id, match_id, slot, round, coalesce(string_agg(opponent_action, '') OVER (
        PARTITION BY run_id, match_id, slot ORDER BY round
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), '') AS history
    FROM move_views
), shown AS (
    SELECT * REPLACE (
        regexp_replace(prompt, 'recent=[CD]+', 'recent=' || right(history, history_window)) AS prompt)
    FROM (SELECT *, unnest([3, 10, 40, 100]) AS history_window
          FROM render_prompts JOIN histories USING (run_id, match_id, slot, round))
)
SELECT run_id, persona, history_window, count(*) AS n_prompts, count(DISTINCT prompt) AS n_distinct,
       sum(length(system_text || prompt))::BIGINT AS total_chars,
       max(length(system_text || prompt)) AS max_chars,
       count(*) FILTER (length(history) > history_window) AS n_cut,
       count(*) FILTER ('D' IN history AND 'D' NOT IN right(history, history_window))
           AS n_hidden_defections
FROM shown GROUP BY ALL
