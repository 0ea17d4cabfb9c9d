-- uses: training_matrix
SELECT game_id, COLUMNS('_diff'), home_win FROM training_matrix
