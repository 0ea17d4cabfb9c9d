-- uses: predict_matchups
SELECT event_id, home_win_prob, away_win_prob FROM predict_matchups
