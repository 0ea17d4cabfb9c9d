-- uses: score_past_games
SELECT game_id, home_win_prob FROM score_past_games
