-- uses: score_past_games
WITH bins AS (
    SELECT split, least(floor(10 * home_win_prob), 9)::INT AS bin_no, count(*) AS games,
           avg(home_win_prob) AS mean_prob, avg(home_win) AS home_win_rate,
           home_win_rate - mean_prob AS gap
    FROM score_past_games
    GROUP BY split, bin_no
)
SELECT *,
       (SELECT sum(abs(gap) * games) / sum(games) FROM bins WHERE split = b.split)
           AS calibration_error
FROM bins b
