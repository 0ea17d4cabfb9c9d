-- uses: score_past_games
WITH thresholds AS (
    SELECT n::INT AS threshold_no,
           CASE n WHEN 0 THEN -1e-7 WHEN 199 THEN 1 + 1e-7 ELSE n / 199 END AS threshold
    FROM range(200) numbers(n)
)
SELECT threshold_no, threshold,
       count(*) FILTER (home_win_prob > threshold AND home_win = 1) AS true_pos,
       count(*) FILTER (home_win_prob > threshold AND home_win = 0) AS false_pos,
       count(*) FILTER (home_win_prob <= threshold AND home_win = 1) AS false_neg,
       count(*) FILTER (home_win_prob <= threshold AND home_win = 0) AS true_neg,
       true_pos / nullif(true_pos + false_neg, 0) AS true_pos_rate,
       false_pos / nullif(false_pos + true_neg, 0) AS false_pos_rate
FROM thresholds LEFT JOIN score_past_games ON split = 'test'
GROUP BY threshold_no, threshold
