-- uses: listing_scores
SELECT event_id, z[1] AS epa_diff, z[2] AS success_diff, z[3] AS turnover_diff, z[4] AS elo_diff,
       z[5] AS epa_diff_ewm_3, z[6] AS epa_diff_ewm_7, z[7] AS rest_diff
FROM listing_scores
WHERE newest AND model_name = 'current'
