-- uses: game_features
WITH batches AS (
    SELECT game_id,
           year(make_timestamp(epoch_us(min(published_at))))::INT AS first_batch,
           year(make_timestamp(epoch_us(max(published_at))))::INT AS last_batch
    FROM plays
    WHERE season_type = 'REG'
    GROUP BY game_id
)
SELECT game_id, league_id, game_date, home_win, epa_diff, success_diff, turnover_diff, elo_diff,
       epa_diff_ewm_3, epa_diff_ewm_7, rest_diff::DOUBLE AS rest_diff, first_batch, last_batch
FROM game_features JOIN batches USING (game_id)
