-- uses: implied_probability
SELECT snapshot_id, home_implied_prob, away_implied_prob,
       printf('%.1f%%', home_implied_prob * 100) AS home_percent,
       printf('%.1f%%', away_implied_prob * 100) AS away_percent
FROM implied_probability
