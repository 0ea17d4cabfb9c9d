-- uses: clean_plays, game_results
SELECT passer_id, game_id, g.game_date, count(*) AS dropbacks,
       count(*) FILTER (interception = 1) AS interceptions, avg(epa) AS epa_per_dropback,
       coalesce(sum(count(*)) OVER earlier, 0)::BIGINT AS prior_dropbacks,
       sum(sum(epa)) OVER earlier / sum(count(epa)) OVER earlier AS prior_epa_per_dropback
FROM clean_plays JOIN game_results g USING (game_id)
WHERE pass_attempt = 1 AND passer_id IS NOT NULL
GROUP BY passer_id, game_id, g.game_date
WINDOW earlier AS (PARTITION BY passer_id ORDER BY g.game_date, game_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
