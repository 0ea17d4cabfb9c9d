-- uses: feed_verdicts, feed_listings
SELECT response_id, league_id, verdict,
       count(place)::INT AS listed,
       count(*) FILTER (NOT complete)::INT AS incomplete,
       count(*) FILTER (complete AND home_decimal_odds > 1 AND away_decimal_odds > 1)::INT AS priced
FROM feed_verdicts LEFT JOIN feed_listings USING (response_id, league_id)
GROUP BY ALL
