-- uses: prediction_summary
SELECT *,
       CASE WHEN home_win_prob > 0.5 THEN home_team
            WHEN home_win_prob < 0.5 THEN away_team END AS predicted_winner,
       abs(home_win_prob - away_win_prob) AS confidence
FROM prediction_summary
