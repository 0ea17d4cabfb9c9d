-- uses: training_matrix
WITH scaled AS MATERIALIZED (
    SELECT game_id, home_win, model_name,
           [([epa_diff, success_diff, turnover_diff, elo_diff, epa_diff_ewm_3, epa_diff_ewm_7,
              rest_diff][i] - means[i]) / scales[i] FOR i IN range(1, 8)] AS z
    FROM training_matrix, saved_models
    WHERE split = 'test'
), first_layer AS MATERIALIZED (
    SELECT s.*, [greatest(list_dot_product(w1[i], z) + b1[i], 0) FOR i IN range(1, 65)] AS h1
    FROM scaled s JOIN saved_models USING (model_name)
), scored AS MATERIALIZED (
    SELECT game_id, home_win, model_name,
           1 / (1 + exp(-b3 - list_sum([w3[i] * greatest(list_dot_product(w2[i], h1) + b2[i], 0)
                                        FOR i IN range(1, 33)]))) AS p
    FROM first_layer JOIN saved_models USING (model_name)
), graded AS MATERIALIZED (
    SELECT *, least(greatest(p, 1e-7), 1 - 1e-7) AS held,
           -ln(if(home_win = 1, held, 1 - held)) AS loss,
           greatest(ceil(199 * p), 1) AS bucket
    FROM scored
), gains AS (
    SELECT g.model_name, count(*) AS games, avg(g.loss) AS log_loss,
           avg(c.loss - g.loss) AS mean_gain,
           stddev_samp(c.loss - g.loss) / sqrt(count(*)) AS gain_error
    FROM graded g JOIN (FROM graded WHERE model_name = 'current') c USING (game_id)
    GROUP BY ALL
), areas AS (
    SELECT model_name, avg((sign(w.bucket - l.bucket) + 1) / 2) AS auc
    FROM graded w JOIN graded l USING (model_name)
    WHERE w.home_win = 1 AND l.home_win = 0
    GROUP BY ALL
), judged AS (
    SELECT model_name, coalesce(games, 0) AS games, log_loss, auc, mean_gain, gain_error,
           coalesce(mean_gain > 2 * gain_error + 1e-9, false) AS passes
    FROM saved_models LEFT JOIN gains USING (model_name) LEFT JOIN areas USING (model_name)
)
SELECT *,
       model_name = coalesce((SELECT model_name FROM judged WHERE passes
                              ORDER BY round(log_loss, 9), model_name LIMIT 1),
                             'current') AS serving
FROM judged
