-- uses: numbered_history
SELECT league_id, team, elo_pre AS elo, days_rest
FROM numbered_history
QUALIFY game_no = max(game_no) OVER (PARTITION BY league_id, team)
