-- uses: latest_events, game_results
SELECT event_id, e.league_id, commence_time, game_id, season, game_date, home_margin, home_win
FROM latest_events e
LEFT JOIN game_results g
       ON g.league_id = e.league_id AND g.home_team = home_team_abbr
      AND g.away_team = away_team_abbr AND game_date BETWEEN start_date - 1 AND start_date
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY game_date DESC, game_id) = 1
