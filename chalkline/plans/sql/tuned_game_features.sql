-- uses: game_results, elo_parameter_search, elo_replays, stack_sides, ewma_diffs, rest_diff
WITH form AS MATERIALIZED (
    SELECT game_id, side,
           avg(epa_per_play) OVER previous AS epa,
           avg(success_rate) OVER previous AS success,
           avg(turnovers) OVER previous AS turnovers
    FROM stack_sides
    WINDOW previous AS (PARTITION BY league_id, team ORDER BY game_date, game_id
                        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT game_id, league_id, game_date, home_win, k, home_advantage, home_elo_pre, away_elo_pre,
       h.epa - a.epa AS epa_diff,
       h.success - a.success AS success_diff,
       a.turnovers - h.turnovers AS turnover_diff,
       home_elo_pre - away_elo_pre AS elo_diff,
       epa_diff_ewm_3, epa_diff_ewm_7, rest_diff::DOUBLE AS rest_diff
FROM game_results
JOIN elo_replays USING (game_id, league_id, home_win)
JOIN elo_parameter_search USING (league_id, k, home_advantage)
JOIN (FROM form WHERE side = 'home') h USING (game_id)
JOIN (FROM form WHERE side = 'away') a USING (game_id)
JOIN ewma_diffs USING (game_id)
JOIN rest_diff USING (game_id)
WHERE is_best
