-- uses: feed_listings
SELECT * EXCLUDE (response_id, fetched_at, place, complete)
FROM feed_listings
WHERE complete
QUALIFY row_number() OVER (PARTITION BY event_id
                           ORDER BY fetched_at DESC, response_id DESC, place) = 1
