-- uses: team_serving_profiles
SELECT league_id, team, COLUMNS('^form_') FROM team_serving_profiles
