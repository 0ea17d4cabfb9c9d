-- uses: flatten_odds
SELECT snapshot_id, home_decimal_odds, away_decimal_odds,
       if(home_decimal_odds > 0, 1 / home_decimal_odds, NULL) AS home_implied_prob,
       if(away_decimal_odds > 0, 1 / away_decimal_odds, NULL) AS away_implied_prob
FROM flatten_odds
