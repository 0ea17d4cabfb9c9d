-- uses: clean_plays
SELECT game_id, league_id, count(*) AS landed_rows, coalesce(sum(yards_gained), 0) AS yards,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM (SELECT DISTINCT * FROM clean_plays)
GROUP BY ALL
