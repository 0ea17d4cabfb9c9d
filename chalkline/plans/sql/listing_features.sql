-- The model's inputs for the first complete listing of each event in every response.
-- uses: feed_listings, team_serving_profiles
WITH profiles AS (
    SELECT league_id, team,
           [form_epa, form_success, -form_turnovers, elo, form_ewma_3, form_ewma_7, days_rest] AS v
    FROM team_serving_profiles
)
SELECT l.* EXCLUDE (place, complete),
       h.v IS NOT NULL AS home_has_history,
       a.v IS NOT NULL AS away_has_history,
       [coalesce(pair[1] - pair[2], 0)
        FOR pair IN list_zip(coalesce(h.v, [0, 0, 0, 1500, 0, 0, 7]),
                             coalesce(a.v, [0, 0, 0, 1500, 0, 0, 7]))] AS x,
       rank() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, response_id DESC) = 1 AS newest
FROM feed_listings l
LEFT JOIN profiles h ON h.league_id = l.league_id AND h.team = home_team_abbr
LEFT JOIN profiles a ON a.league_id = l.league_id AND a.team = away_team_abbr
WHERE complete
QUALIFY place = min(place) OVER (PARTITION BY response_id, event_id)
