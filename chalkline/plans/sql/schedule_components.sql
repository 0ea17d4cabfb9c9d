-- uses: game_sides
WITH RECURSIVE reach AS (
    SELECT DISTINCT league_id, team, team AS reached FROM game_sides
    UNION
    SELECT r.league_id, r.team, opponent
    FROM reach r JOIN game_sides s ON s.league_id = r.league_id AND s.team = reached
), members AS (
    SELECT league_id, team, min(reached) AS group_team, count(*) AS group_size
    FROM reach
    GROUP BY ALL
)
SELECT league_id, team, group_team, group_size,
       sum(count(*) FILTER (side = 'home')) OVER (PARTITION BY league_id, group_team)::BIGINT
           AS group_games,
       count(DISTINCT opponent) AS opponents
FROM members JOIN game_sides USING (league_id, team)
GROUP BY league_id, team, group_team, group_size
