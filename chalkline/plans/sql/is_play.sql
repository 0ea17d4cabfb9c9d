SELECT game_id, play_id, play_type IS NOT NULL AND play_type != 'no_play' AS is_play FROM plays
