-- uses: predict_matchups
SELECT event_id, home_edge, away_edge,
       if(home_edge > 0, 'positive', if(home_edge < 0, 'negative', 'none')) AS home_edge_class,
       if(away_edge > 0, 'positive', if(away_edge < 0, 'negative', 'none')) AS away_edge_class
FROM predict_matchups
