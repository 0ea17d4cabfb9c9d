-- uses: clean_plays
SELECT * REPLACE (nullif(nullif(play_text, ''), 'NA') AS play_text) FROM clean_plays
