-- uses: implied_probability, us_odds
SELECT e.* EXCLUDE (home_team, away_team), h.team AS home_team_abbr, a.team AS away_team_abbr,
       i.* EXCLUDE (snapshot_id), home_us_odds, away_us_odds
FROM (SELECT DISTINCT * EXCLUDE (bookmakers) FROM odds_events) e
JOIN (SELECT DISTINCT * FROM implied_probability) i USING (snapshot_id)
JOIN (SELECT DISTINCT * FROM us_odds) u USING (snapshot_id)
LEFT JOIN teams h ON h.league_id = e.league_id AND h.team_name = home_team
LEFT JOIN teams a ON a.league_id = e.league_id AND a.team_name = away_team
