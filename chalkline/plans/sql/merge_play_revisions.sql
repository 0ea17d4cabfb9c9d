WITH versions AS (
    SELECT * EXCLUDE (revised_at), revised_at AS changed_at FROM play_revisions
    UNION ALL BY NAME
    SELECT * EXCLUDE (published_at), published_at AS changed_at, false AS is_deleted FROM plays
)
SELECT * EXCLUDE (is_deleted)
         REPLACE (if(isnan(epa), NULL, epa) AS epa,
                  if(isnan(yards_gained), NULL, yards_gained) AS yards_gained)
FROM versions
QUALIFY row_number() OVER (PARTITION BY game_id, play_id
                           ORDER BY revision_id IS NULL, changed_at DESC, revision_id DESC) = 1
        AND NOT is_deleted
