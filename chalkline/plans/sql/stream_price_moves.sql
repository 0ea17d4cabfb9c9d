-- uses: bookmaker_quotes
SELECT snapshot_id, bookmaker, event_id, fetched_at,
       lag(snapshot_id) OVER series AS previous_snapshot_id,
       lag(fair_home_prob) OVER series AS previous_prob,
       fair_home_prob, fair_home_prob - previous_prob AS movement
FROM bookmaker_quotes
WINDOW series AS (PARTITION BY event_id, bookmaker ORDER BY fetched_at, snapshot_id)
QUALIFY abs(movement) > 0.05 + 1e-9
