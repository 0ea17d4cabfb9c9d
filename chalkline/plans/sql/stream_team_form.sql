-- uses: stack_sides
WITH aged AS (
    SELECT *, row_number() OVER (PARTITION BY league_id, team
                                 ORDER BY game_date DESC, game_id DESC) AS age
    FROM stack_sides
), summed AS (
    SELECT league_id, team, count(*) AS games, max(game_date) AS last_game_date,
           avg(epa_per_play) FILTER (age <= 3) AS rolling_epa,
           avg(success_rate) FILTER (age <= 3) AS rolling_success,
           avg(turnovers) FILTER (age <= 3) AS rolling_turnovers,
           list([epa_per_play, age] ORDER BY age DESC) FILTER (epa_per_play IS NOT NULL) AS seen
    FROM aged
    GROUP BY league_id, team
)
SELECT * EXCLUDE (seen),
       list_reduce(seen, lambda m, x: [(0.5 ** (m[2] - x[2]) * m[1] + 0.5 * x[1])
                                       / (0.5 ** (m[2] - x[2]) + 0.5), x[2]])[1] AS ewma_epa_3,
       list_reduce(seen, lambda m, x: [(0.75 ** (m[2] - x[2]) * m[1] + 0.25 * x[1])
                                       / (0.75 ** (m[2] - x[2]) + 0.25), x[2]])[1] AS ewma_epa_7
FROM summed
