-- uses: feature_values
SELECT list_position(['epa_diff', 'success_diff', 'turnover_diff', 'elo_diff', 'epa_diff_ewm_3',
                      'epa_diff_ewm_7', 'rest_diff'], feature) AS position,
       feature,
       avg(value) AS mean,
       if(stddev_pop(value) < 1e-9, 1, stddev_pop(value)) AS deviation
FROM feature_values
WHERE split != 'test'
GROUP BY feature
