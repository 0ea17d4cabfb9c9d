SELECT game_id, play_id, (interception != 0 OR fumble_lost != 0) IS TRUE AS is_turnover FROM plays
