-- uses: feature_matrix, model_store
SELECT * FROM feature_matrix JOIN model_store USING (game_id)
