-- uses: link_events_to_games, market_lines, score_past_games
SELECT season, count(*) AS events,
       count(*) FILTER (gain > 1e-9) AS moved_towards,
       count(*) FILTER (gain < -1e-9) AS moved_away,
       avg(gain) AS mean_movement
FROM (SELECT season, CASE WHEN home_win_prob > open_prob THEN movement
                          WHEN home_win_prob < open_prob THEN -movement
                          ELSE 0 END AS gain
      FROM link_events_to_games
      JOIN market_lines USING (event_id)
      JOIN score_past_games USING (game_id))
GROUP BY season
