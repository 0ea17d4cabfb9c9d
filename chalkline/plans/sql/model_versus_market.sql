-- uses: closing_lines, score_past_games, elo_pregame_ratings
WITH opinions AS (
    SELECT season, home_win, unnest(['model', 'elo', 'market']) AS predictor,
           unnest([home_win_prob, home_expected, close_prob]) AS p
    FROM closing_lines
    JOIN score_past_games USING (game_id)
    JOIN elo_pregame_ratings USING (game_id)
    WHERE home_margin IS NOT NULL
)
SELECT season, predictor, count(*) AS games, avg((p - home_win) ** 2) AS brier,
       avg(-ln(least(greatest(if(home_win = 1, p, 1 - p), 1e-7), 1 - 1e-7))) AS log_loss
FROM opinions
GROUP BY season, predictor
