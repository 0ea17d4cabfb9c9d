-- uses: game_sides
SELECT league_id, team, game_date, game_id,
       row_number() OVER (PARTITION BY league_id, team
                          ORDER BY game_date DESC, game_id DESC)::INT AS recency
FROM game_sides
QUALIFY recency <= 3
