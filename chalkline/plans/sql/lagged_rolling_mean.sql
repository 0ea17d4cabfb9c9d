-- uses: team_rolling_form
SELECT * EXCLUDE (last_game_date, days_rest) FROM team_rolling_form
