-- uses: edge_backtest
SELECT band / 20 AS min_edge, count(*) AS bets, sum(profit) AS profit,
       avg(profit) AS return_per_bet, stddev_samp(profit) / sqrt(count(*)) AS standard_error
FROM (SELECT DISTINCT floor(edge * 20) AS band FROM edge_backtest)
JOIN edge_backtest ON edge * 20 >= band
GROUP BY band
