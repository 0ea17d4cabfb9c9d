-- uses: clean_plays
WITH marked AS (
    SELECT *,
           posteam IS DISTINCT FROM lag(posteam) OVER (PARTITION BY game_id ORDER BY play_id) AS new
    FROM (SELECT DISTINCT * FROM clean_plays)
    WHERE season_type = 'REG' AND posteam IN (home_team, away_team)
), numbered AS (
    SELECT *, sum(new::INT) OVER (PARTITION BY game_id ORDER BY play_id)::INT AS drive_no
    FROM marked
)
SELECT game_id, drive_no, posteam AS team,
       min(play_id) AS first_play_id, max(play_id) AS last_play_id,
       count(*) FILTER (play_type != 'no_play') AS plays,
       coalesce(sum(yards_gained), 0) AS yards, coalesce(sum(epa), 0) AS total_epa,
       last(CASE WHEN interception != 0 OR fumble_lost != 0 THEN 'turnover'
                 WHEN touchdown = 1 THEN 'touchdown'
                 WHEN play_type IN ('punt', 'field_goal') THEN play_type
                 ELSE 'other' END ORDER BY play_id) AS ending
FROM numbered
GROUP BY game_id, drive_no, posteam
