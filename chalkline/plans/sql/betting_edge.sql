-- uses: predict_matchups
SELECT event_id, COLUMNS('_(prob|edge)$') FROM predict_matchups
