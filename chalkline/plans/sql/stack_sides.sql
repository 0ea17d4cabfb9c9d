-- uses: game_sides, team_game_stats
SELECT game_id, side, league_id, team, game_date, epa_per_play, success_rate, turnovers
FROM game_sides LEFT JOIN team_game_stats USING (game_id, team)
