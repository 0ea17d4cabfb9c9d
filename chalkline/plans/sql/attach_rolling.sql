-- uses: game_results, rolling_diffs
SELECT g.*, COLUMNS('_rolling_') FROM game_results g JOIN rolling_diffs USING (game_id)
