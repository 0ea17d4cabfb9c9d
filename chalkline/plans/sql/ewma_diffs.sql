-- uses: team_ewma_form
SELECT game_id,
       h.ewma_epa_3 AS home_ewma_epa_3, a.ewma_epa_3 AS away_ewma_epa_3,
       h.ewma_epa_7 AS home_ewma_epa_7, a.ewma_epa_7 AS away_ewma_epa_7,
       h.ewma_success_3 AS home_ewma_success_3, a.ewma_success_3 AS away_ewma_success_3,
       h.ewma_success_7 AS home_ewma_success_7, a.ewma_success_7 AS away_ewma_success_7,
       h.ewma_turnovers_3 AS home_ewma_turnovers_3, a.ewma_turnovers_3 AS away_ewma_turnovers_3,
       h.ewma_turnovers_7 AS home_ewma_turnovers_7, a.ewma_turnovers_7 AS away_ewma_turnovers_7,
       coalesce(h.ewma_epa_3, 0) - coalesce(a.ewma_epa_3, 0) AS epa_diff_ewm_3,
       coalesce(h.ewma_epa_7, 0) - coalesce(a.ewma_epa_7, 0) AS epa_diff_ewm_7,
       coalesce(h.ewma_success_3, 0) - coalesce(a.ewma_success_3, 0) AS success_diff_ewm_3,
       coalesce(a.ewma_turnovers_3, 0) - coalesce(h.ewma_turnovers_3, 0) AS turnover_diff_ewm_3
FROM team_ewma_form h JOIN team_ewma_form a USING (game_id)
WHERE h.side = 'home' AND a.side = 'away'
