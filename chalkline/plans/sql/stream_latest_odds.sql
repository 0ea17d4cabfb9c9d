-- uses: bookmaker_quotes
SELECT event_id, bookmaker, snapshot_id, fetched_at, home_price, away_price
FROM bookmaker_quotes
QUALIFY row_number() OVER (PARTITION BY event_id, bookmaker
                           ORDER BY fetched_at DESC, snapshot_id DESC) = 1
