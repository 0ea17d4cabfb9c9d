-- uses: read_forecasts, flatten_odds_archive
SELECT f.*, snapshot_id,
       100 * (home_prob - home_implied_prob) AS home_edge_points,
       100 * (1 - home_prob - away_implied_prob) AS away_edge_points
FROM read_forecasts f
LEFT JOIN flatten_odds_archive s ON s.event_id = f.event_id AND fetched_at <= issued_at
QUALIFY row_number() OVER (PARTITION BY forecast_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
