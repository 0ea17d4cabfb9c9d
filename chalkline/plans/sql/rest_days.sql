-- uses: team_rolling_form
SELECT game_id, side, league_id, team, game_date, last_game_date, days_rest FROM team_rolling_form
