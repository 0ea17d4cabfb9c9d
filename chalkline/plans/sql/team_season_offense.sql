-- uses: game_sides, clean_plays
WITH seasons AS (
    SELECT league_id, season, team, count(*) AS games, avg(scored) AS points_per_game
    FROM game_sides
    GROUP BY ALL
), offense AS (
    SELECT s.league_id, s.season, team, sum(yards_gained) AS gained, avg(epa) AS epa_per_play,
           avg(if(touchdown = 1, 1, 0)) FILTER (play_type IN ('pass', 'run')) AS touchdown_rate
    FROM game_sides s JOIN clean_plays p ON p.game_id = s.game_id AND posteam = team
    GROUP BY ALL
)
SELECT * EXCLUDE (gained), coalesce(gained, 0) AS yards, yards / games AS yards_per_game
FROM seasons LEFT JOIN offense USING (league_id, season, team)
