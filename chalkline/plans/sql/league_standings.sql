-- uses: game_sides
WITH numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY league_id, season, team ORDER BY game_date, game_id) AS n
    FROM game_sides
    WHERE scored + conceded IS NOT NULL
), runs AS (
    SELECT *, n - max(if(scored > conceded, 0, n)) OVER (
                      PARTITION BY league_id, season, team ORDER BY n) AS run
    FROM numbered
), records AS (
    SELECT league_id, season, team,
           count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored < conceded) AS losses,
           count(*) FILTER (scored = conceded) AS ties,
           sum(scored)::BIGINT AS points_for, sum(conceded)::BIGINT AS points_against,
           (wins + ties / 2) / count(*) AS win_share, max(run)::INT AS longest_win_run
    FROM runs
    GROUP BY league_id, season, team
)
SELECT *, rank() OVER (PARTITION BY league_id, season
                       ORDER BY win_share DESC, points_for - points_against DESC)::INT AS place
FROM records
