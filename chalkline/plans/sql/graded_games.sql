-- Each scored game with its log loss and its bucket among 200 thresholds.
-- uses: score_past_games
SELECT *,
       least(greatest(home_win_prob, 1e-7), 1 - 1e-7) AS held,
       -(home_win * ln(held) + (1 - home_win) * ln(1 - held)) AS loss,
       greatest(ceil(199 * home_win_prob), 1) AS bucket
FROM score_past_games
