-- uses: stack_sides
WITH RECURSIVE series AS (
    SELECT game_id, side, league_id, team, n, span, 2 / (span + 1) AS a,
           unnest(['epa', 'success', 'turnovers']) AS measure,
           unnest([epa_per_play, success_rate, turnovers]) AS x
    FROM (SELECT *,
                 row_number() OVER (PARTITION BY league_id, team ORDER BY game_date, game_id) AS n
          FROM stack_sides),
         (VALUES (3), (7)) spans(span)
), before_game AS (
    SELECT league_id, team, measure, span, n, NULL::DOUBLE AS m, 1::DOUBLE AS w
    FROM series WHERE n = 1
    UNION ALL
    SELECT league_id, team, measure, span, n + 1,
           coalesce((w * m + a * x) / (w + a), m, x),
           if(x IS NULL, w, 1) * (1 - a)
    FROM before_game JOIN series USING (league_id, team, measure, span, n)
)
SELECT game_id, side, league_id, team,
       max(m) FILTER (measure = 'epa' AND span = 3) AS ewma_epa_3,
       max(m) FILTER (measure = 'epa' AND span = 7) AS ewma_epa_7,
       max(m) FILTER (measure = 'success' AND span = 3) AS ewma_success_3,
       max(m) FILTER (measure = 'success' AND span = 7) AS ewma_success_7,
       max(m) FILTER (measure = 'turnovers' AND span = 3) AS ewma_turnovers_3,
       max(m) FILTER (measure = 'turnovers' AND span = 7) AS ewma_turnovers_7
FROM series JOIN before_game USING (league_id, team, measure, span, n)
GROUP BY ALL
