-- uses: game_sides
WITH listed AS (
    SELECT league_id, team_name, count(DISTINCT event_id) AS listed_events
    FROM (SELECT league_id, event_id, unnest([home_team, away_team]) AS team_name FROM odds_events)
    GROUP BY ALL
)
SELECT league_id, team_name, listed_events, team, count(game_id) AS games,
       if(team IS NULL, 'unmapped', if(games = 0, 'no_history', 'ok')) AS coverage
FROM listed
LEFT JOIN teams USING (league_id, team_name)
LEFT JOIN game_sides USING (league_id, team)
GROUP BY league_id, team_name, listed_events, team
