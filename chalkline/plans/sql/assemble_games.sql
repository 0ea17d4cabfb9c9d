-- uses: game_results, team_game_stats
SELECT g.*,
       h.plays AS home_plays, a.plays AS away_plays,
       h.epa_per_play AS home_epa_per_play, a.epa_per_play AS away_epa_per_play,
       h.yards_per_play AS home_yards_per_play, a.yards_per_play AS away_yards_per_play,
       h.success_rate AS home_success_rate, a.success_rate AS away_success_rate,
       h.turnovers AS home_turnovers, a.turnovers AS away_turnovers,
       h.pass_attempts AS home_pass_attempts, a.pass_attempts AS away_pass_attempts,
       h.rush_attempts AS home_rush_attempts, a.rush_attempts AS away_rush_attempts
FROM game_results g
LEFT JOIN team_game_stats h ON h.game_id = g.game_id AND h.team = g.home_team
LEFT JOIN team_game_stats a ON a.game_id = g.game_id AND a.team = g.away_team
