-- uses: bookmaker_quotes
SELECT snapshot_id, event_id, count(*)::INT AS quotes,
       max(home_price) AS best_home_price, max(away_price) AS best_away_price,
       first(bookmaker ORDER BY home_price DESC, bookmaker) AS home_bookmaker,
       first(bookmaker ORDER BY away_price DESC, bookmaker) AS away_bookmaker,
       1 / best_home_price + 1 / best_away_price AS implied_total,
       implied_total < 1 - 1e-9 AS arbitrage
FROM bookmaker_quotes
GROUP BY snapshot_id, event_id
