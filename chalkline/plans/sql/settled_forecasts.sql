-- Each forecaster's last readable pre-game forecast per event with a known result.
-- uses: read_forecasts, link_events_to_games
SELECT forecaster, event_id, home_prob, home_win
FROM read_forecasts JOIN link_events_to_games USING (event_id)
WHERE home_prob IS NOT NULL AND home_margin IS NOT NULL AND issued_at < commence_time
QUALIFY row_number() OVER (PARTITION BY forecaster, event_id
                           ORDER BY issued_at DESC, forecast_id DESC) = 1
