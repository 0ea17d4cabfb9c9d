-- Each game from the view of either team.
-- uses: game_results
SELECT game_id, league_id, season, game_date, 'home' AS side, home_team AS team,
       away_team AS opponent, home_score AS scored, away_score AS conceded
FROM game_results
UNION ALL
SELECT game_id, league_id, season, game_date, 'away', away_team, home_team, away_score, home_score
FROM game_results
