-- uses: predicted_winners
SELECT event_id, predicted_winner FROM predicted_winners
