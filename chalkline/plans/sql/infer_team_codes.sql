-- uses: latest_events, game_sides
WITH listed AS (
    SELECT event_id, league_id, start_date, unnest(['home', 'away']) AS side,
           unnest([home_team, away_team]) AS team_name,
           unnest([home_team_abbr, away_team_abbr]) AS team,
           unnest([away_team_abbr, home_team_abbr]) AS opponent
    FROM latest_events
), votes AS (
    SELECT event_id, side, league_id, team_name, l.team, min(g.team) AS inferred_team
    FROM listed l JOIN game_sides g USING (league_id, side, opponent)
    WHERE game_date BETWEEN start_date - 1 AND start_date
    GROUP BY event_id, side, league_id, team_name, l.team
    HAVING count(DISTINCT g.team) = 1
)
SELECT league_id, team_name, team, inferred_team, count(*) AS agreeing_events,
       sum(count(*)) OVER (PARTITION BY league_id, team_name)::BIGINT AS matched_events
FROM votes
GROUP BY league_id, team_name, team, inferred_team
QUALIFY agreeing_events > matched_events / 2 AND inferred_team IS DISTINCT FROM team
