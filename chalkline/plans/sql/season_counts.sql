SELECT season, count(*) AS play_rows FROM plays GROUP BY season
