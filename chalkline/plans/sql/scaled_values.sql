-- Standard scores, one row per game and feature.
-- uses: feature_values, fit_scaler
SELECT game_id, split, feature, (value - mean) / deviation AS z
FROM feature_values LEFT JOIN fit_scaler USING (feature)
