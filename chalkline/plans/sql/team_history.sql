-- uses: numbered_history
SELECT * EXCLUDE (game_no) FROM numbered_history
