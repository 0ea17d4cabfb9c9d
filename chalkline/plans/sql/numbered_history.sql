-- Each team's pre-game values, with its games counted from 1.
-- uses: team_rolling_form, team_ewma_form, elo_pregame_ratings
SELECT league_id, game_date, game_id, side, team, COLUMNS('^rolling_|^ewma_'), days_rest,
       if(side = 'home', home_elo_pre, away_elo_pre) AS elo_pre,
       row_number() OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) AS game_no
FROM team_rolling_form
JOIN team_ewma_form USING (game_id, side, league_id, team)
JOIN elo_pregame_ratings USING (game_id, league_id)
