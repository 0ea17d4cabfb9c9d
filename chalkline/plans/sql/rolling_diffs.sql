-- uses: team_rolling_form
SELECT game_id,
       h.rolling_epa AS home_rolling_epa, a.rolling_epa AS away_rolling_epa,
       h.rolling_success AS home_rolling_success, a.rolling_success AS away_rolling_success,
       h.rolling_turnovers AS home_rolling_turnovers, a.rolling_turnovers AS away_rolling_turnovers,
       h.rolling_epa - a.rolling_epa AS epa_diff,
       h.rolling_success - a.rolling_success AS success_diff,
       a.rolling_turnovers - h.rolling_turnovers AS turnover_diff
FROM team_rolling_form h JOIN team_rolling_form a USING (game_id)
WHERE h.side = 'home' AND a.side = 'away'
