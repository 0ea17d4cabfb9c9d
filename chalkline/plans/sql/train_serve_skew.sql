-- uses: numbered_history, running_profiles, feature_values
WITH known AS (
    SELECT game_id, side,
           if(games IS NULL, [0, 0, 0, 1500, 0, 0, 7],
              [form_epa, form_success, -form_turnovers, elo, form_ewma_3, form_ewma_7, p.days_rest]
           ) AS v
    FROM numbered_history t
    LEFT JOIN running_profiles p
           ON p.league_id = t.league_id AND p.team = t.team AND p.games = t.game_no - 1
), served AS (
    SELECT game_id,
           unnest(['epa_diff', 'success_diff', 'turnover_diff', 'elo_diff', 'epa_diff_ewm_3',
                   'epa_diff_ewm_7', 'rest_diff']) AS feature,
           unnest([coalesce(h.v[i] - a.v[i], 0) FOR i IN range(1, 8)]) AS serving
    FROM known h JOIN known a USING (game_id)
    WHERE h.side = 'home' AND a.side = 'away'
)
SELECT season, feature, count(*) AS games, avg(serving - value) AS mean_gap,
       avg(abs(serving - value)) AS mean_abs_gap, max(abs(serving - value)) AS max_abs_gap
FROM served JOIN feature_values USING (game_id, feature)
GROUP BY season, feature
