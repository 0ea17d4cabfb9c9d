-- uses: flatten_odds
SELECT snapshot_id, home_decimal_odds, away_decimal_odds,
       CASE WHEN h >= 2 THEN printf('+%.0f', (h - 1) * 100)
            WHEN h > 1 THEN printf('-%.0f', 100 / (h - 1)) END AS home_us_odds,
       CASE WHEN a >= 2 THEN printf('+%.0f', (a - 1) * 100)
            WHEN a > 1 THEN printf('-%.0f', 100 / (a - 1)) END AS away_us_odds
FROM (SELECT *, home_decimal_odds AS h, away_decimal_odds AS a FROM flatten_odds)
