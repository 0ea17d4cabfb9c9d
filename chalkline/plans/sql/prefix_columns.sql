-- uses: team_game_stats, game_results
SELECT game_id, plays AS away_plays, epa_per_play AS away_epa_per_play,
       yards_per_play AS away_yards_per_play, success_rate AS away_success_rate,
       turnovers AS away_turnovers, pass_attempts AS away_pass_attempts,
       rush_attempts AS away_rush_attempts
FROM team_game_stats JOIN game_results USING (game_id)
WHERE team = away_team
