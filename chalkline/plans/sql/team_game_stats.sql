-- uses: clean_plays
SELECT game_id,
       posteam AS team,
       count(*) FILTER (play_type != 'no_play') AS plays,
       avg(epa) AS epa_per_play,
       avg(yards_gained) AS yards_per_play,
       count(*) FILTER (epa > 0) / count(*) AS success_rate,
       count(*) FILTER (interception != 0 OR fumble_lost != 0) AS turnovers,
       coalesce(sum(pass_attempt), 0)::BIGINT AS pass_attempts,
       coalesce(sum(rush_attempt), 0)::BIGINT AS rush_attempts
FROM clean_plays
WHERE season_type = 'REG' AND posteam IS NOT NULL
GROUP BY game_id, posteam
