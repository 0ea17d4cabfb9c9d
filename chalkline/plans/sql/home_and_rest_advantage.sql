-- uses: elo_ratings, rest_diff
SELECT season_label, rested, count(*) AS games, avg(home_win) AS home_win_rate,
       avg(home_margin) AS mean_margin, avg(home_expected) AS expected_rate,
       CASE WHEN home_win_rate NOT IN (0, 1)
            THEN 400 * log10(home_win_rate / (1 - home_win_rate)) END AS elo_points
FROM elo_ratings JOIN rest_diff r USING (game_id),
     unnest([season::VARCHAR, 'all']) seasons(season_label),
     unnest([['away', 'equal', 'home'][sign(r.rest_diff) + 2], 'all']) sides(rested)
WHERE home_margin IS NOT NULL
GROUP BY season_label, rested
