-- uses: elo_replays
SELECT game_id, league_id, home_elo_pre, away_elo_pre, home_expected,
       home_elo_pre - away_elo_pre AS elo_diff
FROM elo_replays
WHERE k = 20 AND home_advantage = 65
