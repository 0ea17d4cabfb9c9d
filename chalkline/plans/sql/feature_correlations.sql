-- uses: game_features
WITH melted AS (
    UNPIVOT (SELECT game_id, COLUMNS('_diff|home_margin')::DOUBLE FROM game_features)
    ON COLUMNS(* EXCLUDE (game_id)) INTO NAME name VALUE value
)
SELECT a.name AS first_name, b.name AS second_name, count(*) AS games,
       if(stddev_pop(a.value) >= 1e-9 AND stddev_pop(b.value) >= 1e-9,
          corr(a.value, b.value), NULL) AS correlation
FROM melted a JOIN melted b ON a.game_id = b.game_id AND a.name < b.name
GROUP BY ALL
