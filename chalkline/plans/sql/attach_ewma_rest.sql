-- uses: game_results, ewma_diffs, rest_diff
SELECT g.*, COLUMNS('_ewma_|_days_rest')
FROM game_results g JOIN ewma_diffs USING (game_id) JOIN rest_diff USING (game_id)
