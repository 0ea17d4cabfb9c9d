-- uses: game_results
SELECT game_date, game_id, row_number() OVER (ORDER BY game_date, game_id) - 1 AS time_index
FROM game_results
