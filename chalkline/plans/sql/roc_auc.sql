-- uses: graded_games
SELECT league_id, count(*) AS games,
       (SELECT avg((sign(w.bucket - l.bucket) + 1) / 2)
        FROM graded_games w JOIN graded_games l USING (league_id)
        WHERE league_id = g.league_id AND w.home_win = 1 AND l.home_win = 0) AS auc
FROM graded_games g
GROUP BY league_id
