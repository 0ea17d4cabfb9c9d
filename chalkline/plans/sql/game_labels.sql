-- uses: game_results
SELECT game_id, home_margin, home_win FROM game_results
