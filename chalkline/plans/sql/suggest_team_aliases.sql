WITH unknown AS (
    SELECT league_id, unnest([home_team, away_team]) AS feed_name FROM odds_events
    EXCEPT
    SELECT league_id, team_name FROM teams
), pairs AS (
    SELECT league_id, feed_name, team_name, team,
           trim(regexp_replace(lower(nfc_normalize(feed_name)), ' +', ' ', 'g'), ' ') AS a,
           trim(regexp_replace(lower(nfc_normalize(team_name)), ' +', ' ', 'g'), ' ') AS b,
           array_to_string(list_distinct(regexp_extract_all(a || b, '[^ -~]')), '') AS wide
    FROM unknown JOIN teams USING (league_id)
), candidates AS (
    -- levenshtein counts bytes, so each wide character is swapped for an unused capital letter.
    SELECT league_id, feed_name, team_name, team,
           levenshtein(translate(a, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(b, coalesce(wide, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT
               AS distance
    FROM pairs
    WHERE distance <= 3
)
SELECT *
FROM unknown LEFT JOIN candidates USING (league_id, feed_name)
QUALIFY row_number() OVER (PARTITION BY league_id, feed_name ORDER BY distance, team_name) = 1
