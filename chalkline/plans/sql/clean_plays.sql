-- Plays with NaN turned into null.
SELECT * REPLACE (if(isnan(epa), NULL, epa) AS epa,
                  if(isnan(yards_gained), NULL, yards_gained) AS yards_gained)
FROM plays
