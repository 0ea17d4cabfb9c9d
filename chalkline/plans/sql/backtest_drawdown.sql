-- uses: edge_backtest
WITH totals AS (
    SELECT game_date, count(*) AS bets, sum(profit) AS profit,
           sum(count(*)) OVER (ORDER BY game_date)::BIGINT AS total_bets,
           sum(sum(profit)) OVER (ORDER BY game_date) AS total_profit
    FROM edge_backtest
    GROUP BY game_date
), falls AS (
    SELECT *, total_profit / total_bets AS return_per_bet,
           greatest(0, max(total_profit) OVER (ORDER BY game_date)) AS peak,
           peak - total_profit AS drawdown
    FROM totals
)
SELECT *, max(drawdown) OVER (ORDER BY game_date) AS max_drawdown FROM falls
