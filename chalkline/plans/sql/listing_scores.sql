-- Every saved model's probability for every listing.
-- uses: listing_features
WITH scaled AS MATERIALIZED (
    SELECT l.*, model_name, [(x[i] - means[i]) / scales[i] FOR i IN range(1, 8)] AS z
    FROM listing_features l, saved_models
), first_layer AS MATERIALIZED (
    SELECT s.*, [greatest(list_dot_product(w1[i], z) + b1[i], 0) FOR i IN range(1, 65)] AS h1
    FROM scaled s JOIN saved_models USING (model_name)
)
SELECT f.* EXCLUDE (h1),
       1 / (1 + exp(-b3 - list_sum([w3[i] * greatest(list_dot_product(w2[i], h1) + b2[i], 0)
                                    FOR i IN range(1, 33)]))) AS home_win_prob
FROM first_layer f JOIN saved_models USING (model_name)
