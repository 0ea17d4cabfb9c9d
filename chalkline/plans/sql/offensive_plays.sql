SELECT game_id, play_id, posteam AS team
FROM plays
WHERE season_type = 'REG' AND posteam IS NOT NULL
