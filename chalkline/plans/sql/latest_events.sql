-- Each archived event as its latest snapshot describes it, with team codes.
SELECT event_id, e.league_id, commence_time, home_team, away_team,
       h.team AS home_team_abbr, a.team AS away_team_abbr,
       make_timestamp(epoch_us(commence_time))::DATE AS start_date
FROM odds_events e
LEFT JOIN teams h ON h.league_id = e.league_id AND h.team_name = home_team
LEFT JOIN teams a ON a.league_id = e.league_id AND a.team_name = away_team
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY fetched_at DESC, snapshot_id DESC) = 1
