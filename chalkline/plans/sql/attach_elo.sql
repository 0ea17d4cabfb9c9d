-- uses: elo_ratings
SELECT * EXCLUDE (home_expected, home_gain) FROM elo_ratings
