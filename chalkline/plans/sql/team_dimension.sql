SELECT league_id, team_name, team FROM teams
