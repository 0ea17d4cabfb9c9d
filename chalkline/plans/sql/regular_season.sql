SELECT game_id, play_id, season FROM plays WHERE season_type = 'REG'
