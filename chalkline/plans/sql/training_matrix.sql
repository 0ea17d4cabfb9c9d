-- uses: game_features
SELECT game_id, league_id, season, game_date,
       row_number() OVER (ORDER BY game_date, game_id) - 1 AS time_index,
       CASE WHEN time_index < count(*) OVER () * 4 // 5 * 4 // 5 THEN 'fit'
            WHEN time_index < count(*) OVER () * 4 // 5 THEN 'validation'
            ELSE 'test' END AS split,
       coalesce(epa_diff, 0) AS epa_diff,
       coalesce(success_diff, 0) AS success_diff,
       coalesce(turnover_diff, 0) AS turnover_diff,
       elo_diff, epa_diff_ewm_3, epa_diff_ewm_7, rest_diff::DOUBLE AS rest_diff, home_win
FROM game_features
