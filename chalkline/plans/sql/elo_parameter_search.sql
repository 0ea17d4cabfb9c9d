-- uses: elo_replays
WITH losses AS (
    SELECT league_id, k, home_advantage, count(*) AS games,
           avg(-ln(if(home_win = 1, p, 1 - p))) AS log_loss
    FROM (SELECT *, least(greatest(home_expected, 1e-7), 1 - 1e-7) AS p FROM elo_replays)
    GROUP BY ALL
)
SELECT *,
       row_number() OVER (PARTITION BY league_id
                          ORDER BY round(log_loss, 9), k, home_advantage) = 1 AS is_best
FROM losses
