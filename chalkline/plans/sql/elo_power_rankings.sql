-- uses: team_ratings
SELECT * EXCLUDE (last_game_id),
       row_number() OVER (PARTITION BY league_id ORDER BY round(rating, 6) DESC, team)::INT AS place
FROM team_ratings
