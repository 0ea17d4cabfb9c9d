-- uses: graded_games
SELECT split, count(*) AS games, sum(home_win)::BIGINT AS home_wins, avg(loss) AS log_loss,
       (SELECT avg((sign(w.bucket - l.bucket) + 1) / 2)
        FROM graded_games w JOIN graded_games l USING (split)
        WHERE split = g.split AND w.home_win = 1 AND l.home_win = 0) AS auc,
       avg(((home_win_prob > 0.5) = (home_win = 1))::INT) AS accuracy
FROM graded_games g
GROUP BY split
