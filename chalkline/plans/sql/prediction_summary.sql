-- uses: predict_matchups
SELECT event_id, COLUMNS('_(team|win_prob|edge)$') FROM predict_matchups
