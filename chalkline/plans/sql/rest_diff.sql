-- uses: team_rolling_form
SELECT game_id, h.days_rest AS home_days_rest, a.days_rest AS away_days_rest,
       h.days_rest - a.days_rest AS rest_diff
FROM team_rolling_form h JOIN team_rolling_form a USING (game_id)
WHERE h.side = 'home' AND a.side = 'away'
