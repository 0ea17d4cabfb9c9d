-- uses: team_rolling_form
SELECT game_id, side, days_rest, if(days_rest = 0, 7, days_rest) AS served_rest
FROM team_rolling_form
