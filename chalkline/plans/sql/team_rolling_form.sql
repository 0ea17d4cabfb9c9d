-- uses: stack_sides
SELECT *,
       avg(epa_per_play) OVER previous AS rolling_epa,
       avg(success_rate) OVER previous AS rolling_success,
       avg(turnovers) OVER previous AS rolling_turnovers,
       max(game_date) OVER previous AS last_game_date,
       coalesce(game_date - last_game_date, 7)::INT AS days_rest
FROM stack_sides
WINDOW previous AS (PARTITION BY league_id, team ORDER BY game_date, game_id
                    ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
