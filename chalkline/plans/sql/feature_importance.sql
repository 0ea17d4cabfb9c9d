-- uses: training_matrix, graded_games
WITH model AS (
    SELECT * FROM saved_models WHERE model_name = 'current'
), scaled AS MATERIALIZED (
    SELECT game_id, feature_names[fixed] AS feature,
           [if(i = fixed, 0, ([epa_diff, success_diff, turnover_diff, elo_diff, epa_diff_ewm_3,
                               epa_diff_ewm_7, rest_diff][i] - means[i]) / scales[i])
            FOR i IN range(1, 8)] AS z
    FROM training_matrix, model, range(1, 8) inputs(fixed)
    WHERE split = 'test'
), first_layer AS MATERIALIZED (
    SELECT game_id, feature,
           [greatest(list_dot_product(w1[i], z) + b1[i], 0) FOR i IN range(1, 65)] AS h1
    FROM scaled, model
), scores AS MATERIALIZED (
    SELECT game_id, feature,
           1 / (1 + exp(-b3 - list_sum([w3[i] * greatest(list_dot_product(w2[i], h1) + b2[i], 0)
                                        FOR i IN range(1, 33)]))) AS p
    FROM first_layer, model
)
SELECT feature, avg(loss) AS base_loss,
       avg(-ln(least(greatest(if(home_win = 1, p, 1 - p), 1e-7), 1 - 1e-7))) AS ablated_loss,
       ablated_loss - base_loss AS loss_increase,
       avg(abs(p - home_win_prob)) AS mean_prob_shift
FROM scores JOIN graded_games USING (game_id)
GROUP BY feature
