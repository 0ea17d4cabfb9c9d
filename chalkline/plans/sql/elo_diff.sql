-- uses: elo_pregame_ratings
SELECT game_id, home_elo_pre, away_elo_pre, elo_diff FROM elo_pregame_ratings
