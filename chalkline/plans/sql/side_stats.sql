-- uses: team_game_stats, game_results
SELECT s.* FROM team_game_stats s JOIN game_results g USING (game_id) WHERE s.team = g.home_team
