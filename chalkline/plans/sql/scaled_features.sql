-- uses: scaled_values
PIVOT scaled_values
ON feature IN ('epa_diff', 'success_diff', 'turnover_diff', 'elo_diff', 'epa_diff_ewm_3',
               'epa_diff_ewm_7', 'rest_diff')
USING first(z)
