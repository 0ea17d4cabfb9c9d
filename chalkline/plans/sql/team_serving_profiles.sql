-- uses: running_profiles
SELECT * EXCLUDE (game_date)
FROM running_profiles
QUALIFY games = max(games) OVER (PARTITION BY league_id, team)
