-- uses: latest_events, running_profiles
WITH sides AS (
    SELECT event_id, league_id, start_date - 2 AS cutoff_date,
           unnest(['home', 'away']) AS side, unnest([home_team_abbr, away_team_abbr]) AS team
    FROM latest_events
), known AS (
    SELECT event_id, cutoff_date, side, coalesce(games, 0) AS games,
           if(games IS NULL, [0, 0, 0, 1500, 0, 0, 7],
              [form_epa, form_success, -form_turnovers, elo, form_ewma_3, form_ewma_7, days_rest]
           ) AS v
    FROM sides s
    LEFT JOIN running_profiles p
           ON p.league_id = s.league_id AND p.team = s.team AND p.game_date <= cutoff_date
    QUALIFY row_number() OVER (PARTITION BY event_id, side ORDER BY games DESC) = 1
), paired AS (
    SELECT event_id, cutoff_date, h.games AS home_games, a.games AS away_games,
           [coalesce(h.v[i] - a.v[i], 0) FOR i IN range(1, 8)] AS x
    FROM known h JOIN known a USING (event_id, cutoff_date)
    WHERE h.side = 'home' AND a.side = 'away'
)
SELECT * EXCLUDE (x), x[1] AS epa_diff, x[2] AS success_diff, x[3] AS turnover_diff,
       x[4] AS elo_diff, x[5] AS epa_diff_ewm_3, x[6] AS epa_diff_ewm_7, x[7] AS rest_diff
FROM paired
