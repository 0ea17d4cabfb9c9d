-- uses: assemble_games, rolling_diffs, ewma_diffs, rest_diff, elo_diff
SELECT *
FROM assemble_games
JOIN rolling_diffs USING (game_id)
JOIN ewma_diffs USING (game_id)
JOIN rest_diff USING (game_id)
JOIN elo_diff USING (game_id)
