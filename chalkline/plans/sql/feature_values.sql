-- The matrix with one row per game and feature.
-- uses: training_matrix
SELECT game_id, season, split, feature, value
FROM (UNPIVOT training_matrix ON COLUMNS('_diff') INTO NAME feature VALUE value)
