-- uses: write_plays_csv
SELECT season,
       count(*) AS play_rows,
       count(DISTINCT game_id) AS games,
       count(*) - count(epa) AS missing_epa,
       coalesce(sum(yards_gained), 0) AS yards,
       coalesce(sum(length(play_text)), 0)::BIGINT AS text_chars,
       min(game_date) AS first_date,
       max(game_date) AS last_date
FROM write_plays_csv
WHERE season IN (2024, 2025)
GROUP BY season
