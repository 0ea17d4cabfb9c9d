WITH games AS (
    SELECT game_id,
           first(league_id ORDER BY clock NULLS LAST, league_id) AS league_id,
           first(season ORDER BY clock NULLS LAST, season) AS season,
           first(game_date ORDER BY clock NULLS LAST, game_date) AS game_date,
           first(home_team ORDER BY clock NULLS LAST, home_team) AS home_team,
           first(away_team ORDER BY clock NULLS LAST, away_team) AS away_team,
           last(home_score ORDER BY clock NULLS LAST, home_score)
               FILTER (home_score IS NOT NULL) AS home_score,
           last(away_score ORDER BY clock NULLS LAST, away_score)
               FILTER (away_score IS NOT NULL) AS away_score
    FROM (SELECT *, game_seconds_remaining AS clock FROM plays WHERE season_type = 'REG')
    GROUP BY game_id
)
SELECT *, home_score - away_score AS home_margin, if(home_margin > 0, 1, 0) AS home_win FROM games
