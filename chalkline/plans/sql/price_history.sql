-- uses: bookmaker_quotes
WITH marked AS (
    SELECT *, [home_price, away_price] IS DISTINCT FROM lag([home_price, away_price]) OVER (
                  PARTITION BY event_id, bookmaker ORDER BY fetched_at, snapshot_id) AS changed
    FROM bookmaker_quotes
), numbered AS (
    SELECT *, sum(changed::INT) OVER (
                  PARTITION BY event_id, bookmaker ORDER BY fetched_at, snapshot_id
              )::INT AS period_no
    FROM marked
)
SELECT event_id, bookmaker, period_no, home_price, away_price, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY event_id, bookmaker ORDER BY period_no) AS valid_to,
       count(*) AS quotes
FROM numbered
GROUP BY event_id, bookmaker, period_no, home_price, away_price
