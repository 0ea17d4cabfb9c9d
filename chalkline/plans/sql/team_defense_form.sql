-- uses: game_sides, clean_plays
WITH allowed AS (
    SELECT s.game_id, side, s.league_id, team, s.game_date,
           sum(yards_gained) AS yards_allowed, avg(epa) AS epa_allowed,
           avg(if(sack = 1 OR qb_hit = 1, 1, 0)) FILTER (pass_attempt = 1) AS pressure_rate
    FROM game_sides s LEFT JOIN clean_plays p ON p.game_id = s.game_id AND posteam = opponent
    GROUP BY ALL
)
SELECT * EXCLUDE (game_date),
       avg(yards_allowed) OVER previous AS rolling_yards_allowed,
       avg(epa_allowed) OVER previous AS rolling_epa_allowed,
       avg(pressure_rate) OVER previous AS rolling_pressure_rate
FROM allowed
WINDOW previous AS (PARTITION BY league_id, team ORDER BY game_date, game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
