-- uses: graded_games
SELECT league_id, count(*) AS games, avg(loss) AS log_loss FROM graded_games GROUP BY league_id
