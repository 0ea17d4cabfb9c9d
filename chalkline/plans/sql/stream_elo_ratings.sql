-- uses: team_ratings
SELECT league_id, team, games, last_game_id, rating FROM team_ratings
