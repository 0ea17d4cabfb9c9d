-- uses: training_matrix
WITH model AS (
    SELECT * FROM saved_models WHERE model_name = 'current'
), scaled AS MATERIALIZED (
    SELECT game_id,
           [([epa_diff, success_diff, turnover_diff, elo_diff, epa_diff_ewm_3, epa_diff_ewm_7,
              rest_diff][i] - means[i]) / scales[i] FOR i IN range(1, 8)] AS z
    FROM training_matrix, model
), first_layer AS MATERIALIZED (
    SELECT game_id, [greatest(list_dot_product(w1[i], z) + b1[i], 0) FOR i IN range(1, 65)] AS h1
    FROM scaled, model
), scores AS MATERIALIZED (
    SELECT game_id,
           1 / (1 + exp(-b3 - list_sum([w3[i] * greatest(list_dot_product(w2[i], h1) + b2[i], 0)
                                        FOR i IN range(1, 33)]))) AS home_win_prob
    FROM first_layer, model
)
SELECT game_id, league_id, split, home_win, home_win_prob, 1 - home_win_prob AS away_win_prob
FROM training_matrix JOIN scores USING (game_id)
