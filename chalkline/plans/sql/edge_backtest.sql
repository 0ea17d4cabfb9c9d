-- uses: link_events_to_games, flatten_odds, score_past_games
WITH closing AS (
    SELECT l.*, home_decimal_odds, away_decimal_odds,
           home_win_prob - 1 / home_decimal_odds AS home_edge,
           away_win_prob - 1 / away_decimal_odds AS away_edge
    FROM link_events_to_games l
    JOIN flatten_odds USING (event_id)
    JOIN score_past_games USING (game_id)
    WHERE home_margin IS NOT NULL AND fetched_at < l.commence_time
      AND home_decimal_odds > 1 AND away_decimal_odds > 1
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
)
SELECT event_id, league_id, game_id, game_date,
       if(away_edge > home_edge, 'away', 'home') AS side,
       if(side = 'home', home_decimal_odds, away_decimal_odds) AS decimal_odds,
       if(side = 'home', home_edge, away_edge) AS edge,
       CASE sign(if(side = 'home', home_margin, -home_margin))
            WHEN 1 THEN decimal_odds - 1 WHEN 0 THEN 0 ELSE -1 END AS profit
FROM closing
WHERE edge > 0
