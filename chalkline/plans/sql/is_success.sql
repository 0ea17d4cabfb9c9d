-- uses: clean_plays
SELECT game_id, play_id, (epa > 0) IS TRUE AS is_success FROM clean_plays
