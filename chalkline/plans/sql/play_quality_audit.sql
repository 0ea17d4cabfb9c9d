-- uses: clean_plays
WITH games AS (
    SELECT game_id,
           count(DISTINCT home_score) > 1 OR count(DISTINCT away_score) > 1 AS unsteady,
           count(home_score) = 0 OR count(away_score) = 0 AS unscored,
           count(DISTINCT posteam) FILTER (posteam IN (home_team, away_team)) < 2 AS one_sided
    FROM plays
    GROUP BY game_id
)
SELECT league_id, season,
       count(*) AS play_rows,
       count(*) - count(DISTINCT (game_id, play_id)) AS repeated_rows,
       count(posteam) FILTER (epa IS NULL) AS missing_epa,
       count(*) FILTER (posteam != home_team AND posteam != away_team) AS stray_posteam,
       count(*) FILTER (make_timestamp(epoch_us(published_at))::DATE > game_date + 3) AS late_rows,
       count(DISTINCT game_id) AS games,
       count(DISTINCT game_id) FILTER (unsteady) AS unsteady_score_games,
       count(DISTINCT game_id) FILTER (unscored) AS unscored_games,
       count(DISTINCT game_id) FILTER (one_sided) AS one_sided_games
FROM clean_plays JOIN games USING (game_id)
GROUP BY league_id, season
