-- uses: game_results, elo_pregame_ratings
SELECT * EXCLUDE (elo_diff), 20 * (home_win - home_expected) AS home_gain
FROM game_results JOIN elo_pregame_ratings USING (game_id, league_id)
