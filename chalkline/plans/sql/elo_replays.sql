-- Every league under every searched setting, carrying a list of its teams' ratings game by game.
-- uses: game_results, game_sides
WITH RECURSIVE rosters AS (
    SELECT league_id, list(DISTINCT team) AS codes FROM game_sides GROUP BY league_id
), games AS MATERIALIZED (
    SELECT league_id, game_id, home_win,
           list_position(codes, home_team) AS h, list_position(codes, away_team) AS a,
           row_number() OVER (PARTITION BY league_id ORDER BY game_date, game_id) AS n
    FROM game_results JOIN rosters USING (league_id)
), before_game AS (
    SELECT league_id, k, home_advantage, 1::BIGINT AS n, [1500::DOUBLE FOR c IN codes] AS ratings
    FROM rosters,
         (VALUES (10), (20), (30), (40)) factors(k),
         (VALUES (0), (35), (65), (100)) advantages(home_advantage)
    UNION ALL
    SELECT league_id, k, home_advantage, n + 1,
           list_transform(ratings, lambda r, i: r + ((i = h)::INT - (i = a)::INT) * k * (
               home_win - 1 / (1 + 10 ** ((ratings[a] - ratings[h] - home_advantage) / 400))))
    FROM before_game JOIN games USING (league_id, n)
)
SELECT league_id, game_id, k, home_advantage, home_win,
       ratings[h] AS home_elo_pre,
       ratings[a] AS away_elo_pre,
       1 / (1 + 10 ** ((away_elo_pre - home_elo_pre - home_advantage) / 400)) AS home_expected
FROM before_game JOIN games USING (league_id, n)
