-- uses: predict_matchups, edge_class
SELECT event_id, league_id, home_team, away_team,
       CASE WHEN h >= 2 THEN printf('+%.0f', (h - 1) * 100)
            WHEN h > 1 THEN printf('-%.0f', 100 / (h - 1)) END AS home_us_odds,
       CASE WHEN a >= 2 THEN printf('+%.0f', (a - 1) * 100)
            WHEN a > 1 THEN printf('-%.0f', 100 / (a - 1)) END AS away_us_odds,
       printf('%.1f%%', home_win_prob * 100) AS home_win_prob,
       printf('%.1f%%', away_win_prob * 100) AS away_win_prob,
       printf('%.1f%%', p.home_edge * 100) AS home_edge,
       printf('%.1f%%', p.away_edge * 100) AS away_edge,
       home_edge_class, away_edge_class
FROM (SELECT *, home_decimal_odds AS h, away_decimal_odds AS a FROM predict_matchups) p
JOIN edge_class USING (event_id)
