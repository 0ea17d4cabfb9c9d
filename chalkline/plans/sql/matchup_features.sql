-- uses: listing_features
SELECT event_id, league_id, home_has_history, away_has_history,
       x[1] AS epa_diff, x[2] AS success_diff, x[3] AS turnover_diff, x[4] AS elo_diff,
       x[5] AS epa_diff_ewm_3, x[6] AS epa_diff_ewm_7, x[7] AS rest_diff
FROM listing_features
WHERE newest
