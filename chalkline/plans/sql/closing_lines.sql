-- Each linked game's closing market probability, from the smallest of its priced events.
-- uses: link_events_to_games, market_lines
SELECT game_id, season, home_margin, close_prob
FROM link_events_to_games JOIN market_lines USING (event_id)
WHERE game_id IS NOT NULL
QUALIFY event_id = min(event_id) OVER (PARTITION BY game_id)
