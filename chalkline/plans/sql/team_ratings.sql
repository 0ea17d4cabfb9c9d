-- Each team's rating after its last game, and how it got there.
-- uses: game_sides, elo_ratings
SELECT league_id, team, count(*) AS games,
       last(game_id ORDER BY game_date, game_id) AS last_game_id,
       last(rating_after ORDER BY game_date, game_id) AS rating,
       max(rating_after) AS peak_rating,
       avg(if(side = 'home', away_elo_pre, home_elo_pre)) AS opponent_rating
FROM (SELECT *,
             if(side = 'home', home_elo_pre + home_gain, away_elo_pre - home_gain) AS rating_after
      FROM game_sides JOIN elo_ratings USING (game_id, league_id, season, game_date))
GROUP BY league_id, team
