-- uses: latest_events
SELECT event_id, home_team, away_team, home_team_abbr, away_team_abbr FROM latest_events
