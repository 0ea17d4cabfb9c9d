-- The current model's probabilities and edges for every listing.
-- uses: listing_scores
SELECT *,
       1 - home_win_prob AS away_win_prob,
       if(home_decimal_odds > 0, 1 / home_decimal_odds, NULL) AS home_implied_prob,
       if(away_decimal_odds > 0, 1 / away_decimal_odds, NULL) AS away_implied_prob,
       home_win_prob - home_implied_prob AS home_edge,
       away_win_prob - away_implied_prob AS away_edge
FROM listing_scores
WHERE model_name = 'current'
