WITH entries AS (
    SELECT * EXCLUDE (bookmakers), unnest(bookmakers) AS entry,
           generate_subscripts(bookmakers, 1) AS place
    FROM odds_events
), priced AS (
    SELECT snapshot_id, entry.bookmaker, event_id, league_id, fetched_at, commence_time,
           [o.price FOR o IN entry.markets[1].outcomes IF o.name = home_team][1] AS home_price,
           [o.price FOR o IN entry.markets[1].outcomes IF o.name = away_team][1] AS away_price
    FROM entries
    WHERE entry.bookmaker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY snapshot_id, entry.bookmaker ORDER BY place) = 1
)
SELECT *, 1 / home_price + 1 / away_price - 1 AS overround,
       (1 / home_price) / (1 / home_price + 1 / away_price) AS fair_home_prob
FROM priced
WHERE home_price > 1 AND away_price > 1 AND NOT isnan(home_price + away_price)
