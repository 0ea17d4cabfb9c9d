-- Each team's serving profile as it stood after every one of its games.
-- uses: numbered_history
SELECT league_id, team, now.game_no AS games, now.game_id AS last_game_id, now.game_date,
       avg(past.rolling_epa) AS form_epa,
       avg(past.rolling_success) AS form_success,
       avg(past.rolling_turnovers) AS form_turnovers,
       avg(past.ewma_epa_3) AS form_ewma_3,
       avg(past.ewma_epa_7) AS form_ewma_7,
       if(now.elo_pre = 0, 1500, now.elo_pre) AS elo,
       if(now.days_rest = 0, 7, now.days_rest) AS days_rest
FROM numbered_history now JOIN numbered_history past USING (league_id, team)
WHERE now.game_no - past.game_no BETWEEN 0 AND 2
GROUP BY ALL
