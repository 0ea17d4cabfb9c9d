-- uses: read_forecasts, flatten_odds_archive
SELECT forecast_id, snapshot_id, side, event_id, decimal_odds, p - 1 / decimal_odds AS edge
FROM (SELECT forecast_id, snapshot_id, event_id, unnest(['home', 'away']) AS side,
             unnest([home_prob, 1 - home_prob]) AS p,
             unnest([home_decimal_odds, away_decimal_odds]) AS decimal_odds
      FROM read_forecasts JOIN flatten_odds_archive USING (event_id)
      WHERE fetched_at BETWEEN issued_at AND issued_at + INTERVAL 24 HOURS)
WHERE decimal_odds > 1 AND edge > 1e-9
