-- uses: game_results, game_sides
SELECT g.game_id, count(m.game_id) AS meetings,
       count(*) FILTER (scored > conceded) AS home_team_wins,
       count(*) FILTER (scored < conceded) AS away_team_wins,
       avg(scored - conceded) AS mean_margin, max(m.game_date) AS last_meeting
FROM game_results g
LEFT JOIN game_sides m
       ON m.league_id = g.league_id AND m.team = g.home_team AND m.opponent = g.away_team
      AND scored + conceded IS NOT NULL AND (m.game_date, m.game_id) < (g.game_date, g.game_id)
GROUP BY g.game_id
