-- uses: listing_edges
SELECT response_id, event_id, fetched_at, home_decimal_odds, away_decimal_odds, home_win_prob,
       home_edge, away_edge
FROM listing_edges
